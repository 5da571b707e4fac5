"""Segment codes of the 13-segment account."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscalspark import settings


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pad_code(c, width: int) -> Column:
    """Number to text, NULL to '0', left-padded with zeros (long values are cut to width)."""
    return F.lpad(F.coalesce(_col(c).cast("long").cast("string"), F.lit("0")), width, "0")


def plan_segment(plan_id) -> Column:
    """Plan 90000 means 'no plan' and becomes 0; then zero-padded to 5."""
    p = _col(plan_id)
    return pad_code(F.when(p == F.lit(settings.NO_PLAN), F.lit(0)).otherwise(p), 5)


def split_account_code(code) -> Column:
    """Runs of non-dot characters of a dotted code, in order.

    Empty tokens are skipped, so later tokens shift left; white space stays inside
    a token. NULL gives an empty array.
    """
    c = _col(code)
    return F.coalesce(F.regexp_extract_all(c, F.lit("[^.]+"), 0), F.array().cast("array<string>"))


def token_at(tokens, n: int) -> Column:
    """The nth token (1-based) or NULL past the end."""
    return F.try_element_at(_col(tokens), F.lit(n))


def compose_account_code(*segments) -> Column:
    """Join segments with dots; NULL when any segment is NULL or blank."""
    cols = [_col(s).cast("string") for s in segments]
    bad = None
    for c in cols:
        t = c.isNull() | (F.trim(c) == F.lit(""))
        bad = t if bad is None else (bad | t)
    return F.when(bad, F.lit(None).cast("string")).otherwise(F.concat_ws(".", *cols))
