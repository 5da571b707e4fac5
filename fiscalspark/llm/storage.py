"""Intermediate tables in the folder that the session's ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from fiscalspark.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and return a table that reads it.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
