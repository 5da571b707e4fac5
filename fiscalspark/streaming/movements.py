"""Fund movements as a stream: net balance change per lot.

The extract folder is read with Structured Streaming. Re-sent copies are
dropped by movement id. Lines may arrive more than a year after their document
date and a late line must still count, so no event-time watermark drops data:
the de-duplication state keeps the id of every movement that changed a balance
(the state store spills to disk: the RocksDB provider is used unless the session
names another). Other lines are left out before it, since copies are alike. The
running per-lot sums live in the streaming state store. Each micro-batch emits
only the lots it changed (update mode) with their new totals and writes them
under its own ``batch_id`` partition, so a batch costs what it changed, not the
size of the lot table; a batch replayed after a restart replaces its own
partition. Readers take each lot's total from its latest batch. Progress is kept
in a checkpoint folder, so a restart neither loses nor double-counts a line.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.schemas import TABLES
from fiscalspark.sources.tables import normalize_blanks


def movement_stream(spark: SparkSession, folder: str, file_glob: str = "fund_movement*.parquet",
                    max_files: int | None = None) -> DataFrame:
    """Streaming read of the movement files or folders of files in ``folder``, with the declared schema."""
    r = spark.readStream.schema(TABLES["fund_movement"])
    if max_files:
        r = r.option("maxFilesPerTrigger", max_files)
    return normalize_blanks(r.parquet(os.path.join(folder, file_glob)))


def balance_changes(movements: DataFrame) -> DataFrame:
    """The posted reservations, payments and adjustments with an amount."""
    return movements.where((F.col("status") == F.lit(settings.POSTED)) & F.col("amount").isNotNull()
                           & F.col("doc_kind").isin("RESERVE", "PAYMENT", "ADJUST"))


def lot_delta_lines(changes: DataFrame) -> DataFrame:
    """Signed contributions of ``balance_changes`` to the lots they name."""
    kind = F.col("doc_kind")
    first = (F.when(kind == "RESERVE", -F.col("amount"))
             .when(kind == "PAYMENT", F.coalesce(F.col("released_amount"), F.lit(0)) - F.col("amount"))
             .otherwise(-F.col("amount")))
    parts = F.array(F.struct(F.col("lot_id").alias("lot_id"), first.cast("decimal(18,2)").alias("delta")),
                    F.struct(F.when(kind == "ADJUST", F.col("to_lot_id")).alias("lot_id"),
                             F.when(kind == "ADJUST", F.col("amount")).cast("decimal(18,2)").alias("delta")))
    return (changes.select(F.explode(parts).alias("x")).select("x.lot_id", "x.delta")
            .where(F.col("lot_id").isNotNull() & F.col("delta").isNotNull()))


# State store used for de-duplication and per-lot sums when the session names none.
STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_unless_set(spark: SparkSession) -> None:
    """A restarted query keeps the provider recorded in its checkpoint."""
    if not spark.conf.get(STATE_STORE_KEY, None):
        spark.conf.set(STATE_STORE_KEY, ROCKSDB_PROVIDER)


def run_lot_balance_stream(spark: SparkSession, folder: str, out: str, checkpoint: str,
                           file_glob: str = "fund_movement*.parquet") -> str:
    """Run the stream until the folder is drained; returns the path of the batch table.

    Read the current totals with ``read_lot_balances``.
    """
    _use_rocksdb_unless_set(spark)
    src = movement_stream(spark, folder, file_glob)
    deduped = balance_changes(src).dropDuplicates(["movement_id"])
    agg = lot_delta_lines(deduped).groupBy("lot_id").agg(F.sum("delta").cast("decimal(28,2)").alias("delta"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # Only this batch's partition is replaced, so replaying a batch after a
        # restart writes the same rows again instead of adding to them.
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(out))

    q = (agg.writeStream.outputMode("update").foreachBatch(publish)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return out


def read_lot_balances(spark: SparkSession, out: str) -> DataFrame:
    """Current net change per lot: the total from the latest batch that changed the lot.

    One aggregation over the batch table; periodic compaction into a single
    batch keeps it short.
    """
    return (spark.read.parquet(out).groupBy("lot_id")
            .agg(F.max_by("delta", "batch_id").cast("decimal(28,2)").alias("delta")))


def movement_stream_lot_balances(spark: SparkSession, folder: str, work: str) -> DataFrame:
    out = os.path.join(work, "lot_stream_deltas")
    ckpt = os.path.join(work, "lot_stream_checkpoint")
    run_lot_balance_stream(spark, folder, out, ckpt)
    return read_lot_balances(spark, out)
