"""Running totals within groups of any size, with DataFrame operations only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_ROWS = 50_000


def totals_before(df: DataFrame, group: str, order: Sequence[str], value: Column, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows before this one in its group.

    Each group is dealt over chunks of about ``CHUNK_ROWS`` rows by the hash of the
    ``order`` columns: chunk totals are summed first, then the rows within a chunk.
    So no task holds a whole group. Rows follow each other by chunk, then in the given
    order; equal rows in any. ``group`` may not be null. ``df`` is read three times;
    pass a stored table.
    """
    chunks = df.count() // CHUNK_ROWS + 1
    dealt = df.withColumn("__value", value).withColumn("__chunk", F.pmod(F.xxhash64(*order, F.lit("chunk")), F.lit(chunks)))
    totals = dealt.groupBy(group, "__chunk").agg(F.sum("__value").alias("__total"))
    earlier = Window.partitionBy(group).orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(group, "__chunk", F.coalesce(F.sum("__total").over(earlier), F.lit(0)).alias("__before"))
    within = Window.partitionBy(group, "__chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return dealt.withColumn("__within", F.coalesce(F.sum("__value").over(within), F.lit(0))) \
        .join(totals, [group, "__chunk"]).withColumn(out, F.col("__before") + F.col("__within")) \
        .drop("__value", "__chunk", "__before", "__within")
