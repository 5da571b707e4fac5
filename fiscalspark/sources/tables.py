"""Declared-schema scans of the ledger tables.

Every table is read with its declared schema and every text column goes
through ``blank_to_null`` on entry, because the source system stores '' where it
means "missing". Column pruning and pushdown of non-text predicates still reach
the Parquet scan, since the normalisation is a plain projection.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalspark.schemas import TABLES


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def normalize_blanks(df: DataFrame) -> DataFrame:
    """Turn '' into NULL in every string column, keeping column order.

    The same expression as ``blank_to_null``, written as one SQL projection so
    that a wide table costs one call to build rather than several per column.
    """
    return df.selectExpr(*[
        f"CASE WHEN {_quoted(f.name)} = '' THEN NULL ELSE {_quoted(f.name)} END AS {_quoted(f.name)}"
        if isinstance(f.dataType, T.StringType) else _quoted(f.name)
        for f in df.schema.fields
    ])


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, raw: bool = False,
               where: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Read one ledger table from ``root`` with its declared schema; blanks become NULL.

    ``where`` maps text columns to the non-blank values to keep. The test runs on
    the stored text, before blanks become NULL, so the Parquet scan receives it
    as a pushed filter and skips row groups; a test on the normalised column
    could not be pushed. Since the values are not blank, the rows kept are the
    same either way.
    """
    df = spark.read.schema(TABLES[name]).parquet(table_path(root, name))
    for col, values in (where or {}).items():
        if not values or any(v is None or not str(v).strip() for v in values):
            raise ValueError(f"scan filter on {col} needs non-blank values: {values!r}")
        df = df.where(F.col(col).isin(*values))
    return df if raw else normalize_blanks(df)


class Ledger:
    """Lazy access to the tables of one snapshot folder: ``Ledger(spark, root).fund_lot``.

    ``movements`` may name a merged table of movements (see ``operators.sync.merge_by_key``), which
    is then read in place of the folder's extract. Its lines are bucketed by movement id,
    so that jobs count each of them once without a shuffle.
    """

    def __init__(self, spark: SparkSession, root: str, movements: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.merged = movements

    def table(self, name: str, raw: bool = False) -> DataFrame:
        return read_table(self.spark, self.root, name, raw=raw)

    def regional_headers(self) -> DataFrame:
        """Reservation headers of region 'P' (the regional journals' header filter), filtered in the scan."""
        return read_table(self.spark, self.root, "reservation", where={"region": ("P",)})

    def lots(self, *types: str) -> DataFrame:
        """Fund lots of the given lot types, filtered in the scan."""
        return read_table(self.spark, self.root, "fund_lot", where={"lot_type": types})

    def movements(self, *kinds: str) -> DataFrame:
        """Fund-movement lines of the given document kinds, filtered in the scan."""
        if self.merged is not None:
            return self.merged.where(F.col("doc_kind").isin(*kinds))
        return read_table(self.spark, self.root, "fund_movement", where={"doc_kind": kinds})

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return self.table(name)
        raise AttributeError(name)
