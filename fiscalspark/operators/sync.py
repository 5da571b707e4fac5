"""Table synchronisation without transactions.

* ``sync_children``: make the child rows of submitted parents match a
  submission (update matches, insert new keys, delete rows no longer
  submitted); children of other parents pass through untouched.
* ``upsert_by_id``: update stored rows by id, insert the rest.
* ``merge_by_key``: insert-only merge of an extract into a stored table keyed
  by one column. The table is bucketed by that column and only new rows are written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fiscalspark.operators.joins import join_null_safe


def sync_children(stored: DataFrame, submitted: DataFrame, parents: DataFrame, parent_key: str,
                  keys: Sequence[str]) -> DataFrame:
    """Rows tagged ``action`` in {'keep', 'update', 'insert', 'delete'}.

    ``parents`` lists the submitted parent ids separately, so an empty
    submission for a parent deletes all of its children. Keys match NULL to NULL.
    """
    mine = join_null_safe(stored, parents.select(parent_key).distinct(), [parent_key], "left_semi")
    others = join_null_safe(stored, parents.select(parent_key).distinct(), [parent_key], "left_anti")
    k = [parent_key, *keys]
    s = mine.select(*[F.col(c).alias(f"s_{c}") for c in mine.columns])
    t = submitted.select(*[F.col(c).alias(f"n_{c}") for c in submitted.columns])
    cond = None
    for c in k:
        e = s[f"s_{c}"].eqNullSafe(t[f"n_{c}"])
        cond = e if cond is None else cond & e
    j = s.withColumn("__s", F.lit(True)).join(t.withColumn("__n", F.lit(True)), cond, "full")
    action = (F.when(F.col("__s") & F.col("__n"), F.lit("update"))
              .when(F.col("__n"), F.lit("insert")).otherwise(F.lit("delete")))
    cols = stored.columns
    merged = j.select(action.alias("action"), *[
        (F.when(F.col("__n"), F.col(f"n_{c}")).otherwise(F.col(f"s_{c}")) if c in submitted.columns else F.col(f"s_{c}")).alias(c)
        for c in cols])
    return others.select(F.lit("keep").alias("action"), *cols).unionByName(merged)


def upsert_by_id(stored: DataFrame, submitted: DataFrame, key: str = "id") -> DataFrame:
    """Submitted rows replace stored rows with the same id; other stored rows stay."""
    kept = stored.join(submitted.select(key), key, "left_anti")
    return kept.unionByName(submitted.select(*stored.columns))


def bucketed_table(spark: SparkSession, path: str, schema: StructType, key: str, buckets: int) -> str:
    """Name of the table of the files under ``path``, which Spark keeps in buckets by ``key``.

    The table is declared anew in each session, and finds the files that earlier ones wrote.
    Grouping and joining by the key then need no shuffle.
    """
    name = f"bucketed_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    if not spark.catalog.tableExists(name):
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {name} ({columns}) USING parquet CLUSTERED BY (`{key}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    return name


def merge_by_key(spark: SparkSession, incoming: DataFrame, path: str, key: str, buckets: int = 64) -> DataFrame:
    """Append the incoming rows whose ``key`` the table under ``path`` lacks, one row for each; returns the table.

    ``buckets`` may not change later on. A stopped merge is repeated as a whole.
    """
    name = bucketed_table(spark, path, incoming.schema, key, buckets)
    new = incoming.dropDuplicates([key]).join(spark.table(name).select(key), key, "left_anti")
    new.select(incoming.columns).write.insertInto(name)
    return spark.table(name)
