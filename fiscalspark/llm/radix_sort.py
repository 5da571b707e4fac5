"""Global places of rows by integer keys: a radix sort from the least digit up, distributed over runs of rows.

Each pass is a stable counting sort by one digit. The rows of every run (places that differ
only in their last bits) are counted by digit; sums over these counts, by digit and then by
run, tell where each run's rows with a digit go. No pass compares keys, and no task holds
more than a run's rows of one digit, however many rows have equal keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.llm.storage import stored

DIGIT_BITS = 11
RUN_BITS = 17


def _pass(rows: DataFrame, digit: Column) -> DataFrame:
    """The rows with their ``place`` after a stable sort by ``digit``."""
    dealt = rows.withColumns({"__digit": digit, "__run": F.shiftright("place", RUN_BITS)})
    counts = dealt.groupBy("__digit", "__run").agg(F.count("*").alias("n"))
    by_run = Window.partitionBy("__digit").orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    by_digit = Window.orderBy("__digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("__digit").agg(F.sum("n").alias("n")) \
        .select("__digit", F.coalesce(F.sum("n").over(by_digit), F.lit(0)).alias("__smaller"))  # one row per digit
    begins = counts.select("__digit", "__run", F.coalesce(F.sum("n").over(by_run), F.lit(0)).alias("__earlier")).join(digits, "__digit") \
        .select("__digit", "__run", (F.col("__smaller") + F.col("__earlier")).alias("__begin"))
    within = F.row_number().over(Window.partitionBy("__digit", "__run").orderBy("place")) - 1
    return dealt.withColumn("__within", within).join(begins, ["__digit", "__run"]) \
        .withColumn("place", F.col("__begin") + F.col("__within")).drop("__digit", "__run", "__begin", "__within")


def placed(df: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """The rows with their ``place`` from 0 in the order of the keys, the first one counting most.

    Keys are whole numbers without nulls and are compared as signed 64-bit values. Rows with
    equal keys keep the order in which they were read.
    """
    names = [f"__key{k}" for k in range(len(keys))]
    signed = {n: k.cast("long").bitwiseXOR(F.lit(-2**63)) for n, k in zip(names, keys, strict=True)}
    rows = stored(df.withColumns({**signed, "place": F.monotonically_increasing_id()}), "radix-0")
    varied = rows.agg(*[F.bit_or(n).bitwiseXOR(F.bit_and(n)).alias(n) for n in names]).first()
    passes = [(n, shift) for n in reversed(names) for shift in range(0, 64, DIGIT_BITS)
              if ((varied[n] or 0) % 2**64 >> shift) % 2**DIGIT_BITS]  # digits in which all rows agree need no pass
    for n, shift in passes:
        digit = F.shiftrightunsigned(n, shift).bitwiseAND(F.lit(2**DIGIT_BITS - 1)).cast("int")
        rows = stored(_pass(rows, digit), "radix")
    if not passes:  # all keys are equal, so the order is that of reading, without gaps
        rows = _pass(rows, F.lit(0))
    return rows.drop(*names)
