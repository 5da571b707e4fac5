"""Attachments: uploaded files appended to the attachment store.

Each new file gets the next sequence number of its record after the stored maximum. Only
ids are numbered; the files' bytes join last and never pass through a sort. A run's files have
a folder of their own, so repeating an ingest replaces only that run's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.operators.numbering import id_chunk, number_within_groups
from fiscalspark.sources.sinks import read_run, write_run

RECORD = ["reference_table", "reference_id"]


def assign_sequence(uploads: DataFrame, stored: DataFrame) -> DataFrame:
    """``id``, record and ``sequence`` of uploads, in id order after the record's highest stored number.

    Uploads for a record that is not saved yet (id 0 or none) get no number.
    """
    highest = stored.groupBy(*RECORD).agg(F.max("sequence").alias("highest"))
    saved = F.coalesce(F.col("reference_id"), F.lit(0)) != 0
    numbered = number_within_groups(uploads.select("id", *RECORD).where(saved), RECORD, ["id"], chunk=id_chunk("id"), out="n")
    numbered = numbered.join(highest, RECORD, "left").select(
        "id", *RECORD, (F.col("n") + F.coalesce("highest", F.lit(0))).cast("int").alias("sequence"))
    return numbered.unionByName(uploads.where(~saved).select("id", *RECORD, F.lit(None).cast("int").alias("sequence")))


def ingest_attachments(uploads: DataFrame, stored: DataFrame, store: str, run_id: str) -> DataFrame:
    """Append uploaded files to the store; returns the appended rows without their bytes.

    The extension is what follows the last dot of the name, if there is one. A file without
    content has size 0.
    """
    files = uploads.select("id", "file_name", F.nullif(F.regexp_extract("file_name", r"\.([^.]+)$", 1), F.lit("")).alias("extension"),
                           F.coalesce(F.length("content"), F.lit(0)).cast("long").alias("file_size"),
                           "created_by", "created_on", "content")
    write_run(assign_sequence(uploads, stored).join(files, "id"), store, run_id)
    return read_run(uploads.sparkSession, store, run_id).drop("content")
