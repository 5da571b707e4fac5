"""Parallel extracts from the operational relational database.

Rows are read in ranges of a numeric split column, one range per task, so a
large table is extracted by many tasks at once. Bounds come from the caller or
from a MIN/MAX query pushed to the database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def split_bounds(spark: SparkSession, url: str, table: str, split_col: str, properties: dict) -> tuple[int, int]:
    """Smallest and largest value of the split column, computed by the database."""
    q = f"(SELECT MIN({split_col}) AS lo, MAX({split_col}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).collect()[0]
    return int(row["LO"] if "LO" in row else row[0]), int(row["HI"] if "HI" in row else row[1])


def scan_jdbc(spark: SparkSession, url: str, table: str, split_col: str, num_partitions: int,
              properties: dict | None = None, bounds: tuple[int, int] | None = None,
              fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel ranges of ``split_col``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    lo, hi = bounds or split_bounds(spark, url, table, split_col, props)
    return spark.read.jdbc(url, table, column=split_col, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=props)
