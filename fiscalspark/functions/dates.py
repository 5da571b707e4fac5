"""Date and year expressions of the journal header."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fiscalspark import settings


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def format_date(ts) -> Column:
    """ISO date text of a timestamp; NULL stays NULL."""
    return F.date_format(_col(ts), "yyyy-MM-dd")


def batch_stamp(ts, as_of, pattern: str = "yyMMddHHmmss") -> Column:
    """Batch time stamp; the run's clock ``as_of`` stands in for a missing date."""
    return F.date_format(F.coalesce(_col(ts), F.lit(as_of).cast("timestamp_ntz")), pattern)


def short_year(year) -> Column:
    """Budget year modulo 100 as a number (2605 gives 5)."""
    return (_col(year) % F.lit(100)).cast("int")


def effective_date(year, suffix: str) -> Column:
    """Gregorian year of a Buddhist Era budget year followed by a fixed day text.

    A missing year leaves only the suffix, as null-skipping concatenation does.
    """
    greg = (_col(year) - F.lit(settings.BE_OFFSET)).cast("string")
    return F.concat_ws("", greg, F.lit(suffix))
