"""Sinks: published views, journal staging and audit log, snapshots, quarantine.

Writes are idempotent per run id: each run has its own ``run_id=...`` folder, which
a rerun (or a restart after a stop) replaces as a whole, also with no rows at all.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def publish_view(df: DataFrame, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Create or replace a temporary view with a fixed column list."""
    v = df.select(*columns) if columns else df
    v.createOrReplaceTempView(name)
    return v


def write_run(df: DataFrame, path: str, run_id: str, partitions: int | None = None) -> str:
    """Write ``df`` under ``path/run_id=<run_id>``, replacing only that run's partition."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").parquet(os.path.join(path, f"run_id={run_id}"))
    return path


def read_run(spark: SparkSession, path: str, run_id: str) -> DataFrame:
    """Rows of one run, read from its own partition folder (no run_id column)."""
    return spark.read.parquet(os.path.join(path, f"run_id={run_id}"))


def sink_journal(lines: DataFrame, root: str, run_id: str, interface_on: bool = True) -> DataFrame:
    """Stage journal lines and write their audit copy under one run id.

    The lines are written once to staging; the audit copy is made from the staged
    files, so both hold the same rows even if the input is not deterministic.
    With the interface setting off nothing is staged. Last of all the run's control
    totals go to ``journal_posted``, without which ``write_statuses`` does nothing.
    """
    spark = lines.sparkSession
    staging = os.path.join(root, "journal_staging")
    audit = os.path.join(root, "journal_audit")
    if interface_on:
        write_run(lines, staging, run_id)
        staged = read_run(spark, staging, run_id)
        write_run(staged, audit, run_id)
    else:
        staged = lines.limit(0)
    totals = staged.groupBy("transfertype").agg(F.count("*").alias("lines"), F.sum("entered_dr").alias("total_dr"))
    write_run(totals, os.path.join(root, "journal_posted"), run_id)
    return staged


def write_statuses(statuses: DataFrame, root: str, name: str, run_id: str) -> DataFrame:
    """Write the statuses that a run sets, as table ``name``, and read them back.

    Documents count as confirmed only once the ledger has their lines. So the run's journal
    must be complete: its control totals must exist and agree with its audit copy.
    """
    spark = statuses.sparkSession
    posted = read_run(spark, os.path.join(root, "journal_posted"), run_id).agg(F.coalesce(F.sum("lines"), F.lit(0))).first()[0]
    if posted and posted != read_run(spark, os.path.join(root, "journal_audit"), run_id).count():
        raise RuntimeError(f"the journal of run {run_id} is not complete; no status was changed")
    path = os.path.join(root, name)
    write_run(statuses, path, run_id)
    return read_run(spark, path, run_id)


def write_saves(documents: DataFrame, root: str, run_id: str, as_of: dt.datetime) -> None:
    """Note which documents (``doc_id``) a run saved. What earlier runs wrote for them no longer counts (see ``latest_rows``)."""
    write_run(documents.select("doc_id", F.lit(as_of).cast("timestamp_ntz").alias("saved_on")).distinct(),
              os.path.join(root, "document_saves"), run_id)


def latest_rows(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Rows of table ``name`` in all runs (with ``run_id``), for each document only those of the run that saved it last."""
    saves = spark.read.parquet(os.path.join(root, "document_saves"))
    last = saves.groupBy("doc_id").agg(F.max_by("run_id", F.struct("saved_on", "run_id")).alias("run_id"))
    return spark.read.parquet(os.path.join(root, name)).join(last, ["doc_id", "run_id"], "left_semi")


def write_snapshot(df: DataFrame, root: str, name: str, run_id: str,
                   partition_by: str | None = None, file: str = "") -> DataFrame:
    """Write a new snapshot of a table for a run (as ``file`` in the run's folder, if given); returns it read back."""
    path = os.path.join(root, name, f"run_id={run_id}", file).rstrip("/")
    cols = [partition_by] if partition_by and partition_by in df.columns else []
    df.write.mode("overwrite").partitionBy(*cols).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
