"""Edited returns replace what earlier runs wrote; lots lead lines to their batches; lot tables survive a second run."""

import datetime as dt
import os

from pyspark.sql import functions as F

from fiscalspark import jobs
from fiscalspark.schemas import TABLES
from fiscalspark.sources.sinks import latest_rows, read_run
from fiscalspark.sources.tables import Ledger

NOW = dt.datetime(2025, 9, 30)


def table(spark, name, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in TABLES[name].names) for r in rows], TABLES[name])


def test_a_saved_return_has_pools_and_cuts_of_its_last_run_only(spark, sf001, tmp_path):
    out = str(tmp_path)
    jobs.lot_settlement_run(spark, sf001, out=out, run_id="first")
    first = latest_rows(spark, out, "cut_lineage")
    jobs.return_reapply(spark, sf001, out=out, run_id="second", as_of=dt.datetime(2026, 5, 1))
    for name in ("cut_lineage", "return_pool_lots"):
        rows = latest_rows(spark, out, name)
        assert rows.groupBy("doc_id").agg(F.countDistinct("run_id").alias("runs")).where("runs > 1").count() == 0
        assert {r.run_id for r in rows.select("run_id").distinct().collect()} == {"first", "second"}
    edited = read_run(spark, os.path.join(out, "document_saves"), "second")
    assert first.join(edited, "doc_id", "left_semi").count() > 0
    assert latest_rows(spark, out, "cut_lineage").where("run_id = 'first'").join(edited, "doc_id", "left_semi").count() == 0


def test_return_pools_are_appended_to_the_lot_table(spark, sf001, tmp_path):
    pools = jobs.return_pools(spark, sf001, out=str(tmp_path), run_id="x")
    lots = Ledger(spark, sf001).fund_lot
    written = Ledger(spark, os.path.join(str(tmp_path), "next_ledger", "run_id=x")).fund_lot
    assert written.count() == lots.count() + pools.count() == written.select("id").distinct().count()
