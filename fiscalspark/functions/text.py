"""Text helpers: blank handling and null-skipping concatenation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c, trim: bool = False) -> Column:
    """Empty text counts as missing: '' (or only blanks when ``trim``) becomes NULL."""
    c = _col(c)
    v = F.trim(c) if trim else c
    return F.when(v == F.lit(""), F.lit(None).cast("string")).otherwise(v)


def is_blank(c) -> Column:
    """True when the value is NULL or only white space."""
    c = _col(c)
    return c.isNull() | (F.trim(c.cast("string")) == F.lit(""))


def first_present(*cols) -> Column:
    """NVL over text where '' counts as missing."""
    return F.coalesce(*[blank_to_null(_col(c)) for c in cols])


def concat_text(*parts) -> Column:
    """Concatenate, skipping NULL parts and turning numbers into text; '' becomes NULL.

    Plain strings are literal text; columns are passed as ``Column`` objects.
    """
    cols = [F.lit(p) if isinstance(p, str) else p for p in parts]
    return blank_to_null(F.concat_ws("", *[c.cast("string") for c in cols]))


def row_hash(columns: Sequence[str], seed: int = 0) -> Column:
    """A 64-bit hash of a row's values, and of which are null, as Spark's own hash passes over nulls."""
    return F.xxhash64(F.lit(seed), F.array(*[F.col(c).isNull() for c in columns]), *columns)
