"""Join helpers.

``maybe_broadcast`` broadcasts a side only when the optimizer's size estimate of
its plan is below a bound; otherwise the join stays a shuffle join, where AQE
can still split skewed partitions at run time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size we broadcast (the Spark default threshold is 10 MB).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Largest estimated size of keys that are broadcast only to drop rows before a shuffle.
KEYS_LIMIT_BYTES = 4 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Optimizer estimate of a plan's output size, without running it."""
    try:
        return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    except Exception:
        return None


def maybe_broadcast(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Broadcast hint only for a side whose estimated size is proven below ``limit``."""
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def drop_unmatched(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among ``keys`` (one column), if these are few; else all rows.

    For rows that are shuffled before an inner join drops those without a match.
    """
    few = maybe_broadcast(keys, KEYS_LIMIT_BYTES)
    return df if few is keys else df.join(few, df[column] == few[few.columns[0]], "left_semi")


def null_safe_on(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]) -> Column:
    """Join condition where NULL matches NULL (``<=>``) for each (left, right) column pair."""
    cond = None
    for lc, rc in pairs:
        c = left[lc].eqNullSafe(right[rc])
        cond = c if cond is None else (cond & c)
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL keys match; the result keeps the left key columns.

    Spark plans ``<=>`` keys as hash keys, so this stays a shuffle or broadcast
    hash join rather than a nested loop.
    """
    r = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = null_safe_on(left, r, [(k, f"__r_{k}") for k in keys])
    out = left.join(r, cond, how)
    return out.drop(*[f"__r_{k}" for k in keys])
