"""The complete next lot table, saved transfers, import files and attachments."""

import os
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fiscalspark import jobs
from fiscalspark.operators import joins
from fiscalspark.operators.joins import drop_unmatched
from fiscalspark.plans import balances as B
from fiscalspark.plans.runs import transfer_save_run
from fiscalspark.sources.attachments import assign_sequence
from fiscalspark.sources.sinks import read_run
from fiscalspark.sources.tables import Ledger


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def total(df, column="balance"):
    return df.agg(F.sum(F.coalesce(column, F.lit(0)))).first()[0]


def test_settlement_leaves_a_whole_lot_table(spark, folder, tmp_path):
    out = str(tmp_path)
    rows = jobs.lot_settlement_run(spark, folder, out=out, run_id="x")
    lots = Ledger(spark, folder).fund_lot
    cuts = read_run(spark, os.path.join(out, "cut_lineage"), "x")
    new = rows.where("lot_id IS NULL")
    assert rows.where("lot_id IS NOT NULL").count() == lots.count()
    assert new.count() == cuts.select("movement_id").distinct().count() > 0
    assert total(new) == total(cuts, "amount")
    drawn = jobs.transfer_drawdown(spark, folder, out=out)
    expected = lots.join(drawn.withColumnRenamed("lot_id", "id"), "id", "left").select(F.coalesce("balance_new", "balance").alias("balance"))
    assert total(rows) == total(expected)

    following = os.path.join(out, "next_ledger", "run_id=x")
    table = Ledger(spark, following).fund_lot
    assert table.schema == lots.schema
    assert table.select("id").distinct().count() == table.count() == rows.count()


def test_saved_transfers_keep_their_numbers_and_saving_again_changes_nothing(spark, tmp_path):
    documents = spark.createDataFrame([(1, 2568, "ab", 7, "68ab0007"), (2, 2568, "ab", 8, "68ab0008")],
                                      "doc_id long, budget_year int, unit_code string, running_no int, round_code string")
    lines = spark.createDataFrame([(10, 1, Decimal(5)), (11, 1, Decimal(5)), (20, 2, Decimal(5))], "movement_id long, doc_id long, amount decimal(18,2)")
    sent = spark.createDataFrame([(1, 2568, "ab"), (3, 2568, "ab"), (4, None, "ab")], "doc_id long, budget_year int, unit_code string")
    sent_lines = spark.createDataFrame([(10, 1, None), (30, 3, Decimal(6)), (40, 4, Decimal(6))], lines.schema)
    out = str(tmp_path)
    first = transfer_save_run(documents, lines, sent, sent_lines, out, "1").orderBy("movement_id").collect()
    assert [tuple(r) for r in first] == [
        (10, 1, "update", "68ab0007", None), (11, 1, "delete", "68ab0007", None), (20, 2, "keep", "68ab0008", 5),
        (30, 3, "insert", "68ab0009", 6), (40, 4, "insert", None, 6)]
    tables = [read_run(spark, os.path.join(out, name), "1") for name in ("transfer_document", "transfer_line")]
    transfer_save_run(*tables, sent, sent_lines, out, "2")
    for table, name in zip(tables, ("transfer_document", "transfer_line"), strict=True):
        assert sorted(map(str, table.collect())) == sorted(map(str, read_run(spark, os.path.join(out, name), "2").collect()))


def test_import_lines_are_in_order_and_agree_with_the_manifest(spark, folder, tmp_path):
    out = str(tmp_path)
    manifest = jobs.year_end_import_package(spark, folder, out=out, run_id="x")
    lines = [r.transferno for r in read_run(spark, os.path.join(out, "import_lines"), "x").collect()]
    files = sorted(f for f in os.listdir(os.path.join(out, "import_lines", "run_id=x")) if f.endswith(".parquet"))
    written = read_run(spark, os.path.join(out, "import_lines"), "x")
    ordered = [r.transferno for f in files for r in spark.read.parquet(os.path.join(out, "import_lines", "run_id=x", f)).collect()]
    assert ordered == sorted(lines, key=lambda x: (x is None, (x or "").encode()))
    journal = jobs.year_end_carry_forward_run(spark, folder, out=out)
    assert manifest.agg(F.sum("lines")).first()[0] == journal.count() == len(lines)
    assert total(manifest, "total_dr") == total(journal, "entered_dr")
    assert written.columns == journal.columns and Counter(map(tuple, written.collect())) == Counter(map(tuple, journal.collect()))


def test_lines_without_a_match_are_dropped_early_only_by_few_keys(spark, monkeypatch):
    lines = spark.createDataFrame([(1, 5), (2, 6), (3, None), (4, 5)], "id long, header long")
    keys = spark.range(5, 6).withColumnRenamed("id", "key")
    assert sorted(r.id for r in drop_unmatched(lines, "header", keys.union(keys)).collect()) == [1, 4]
    monkeypatch.setattr(joins, "KEYS_LIMIT_BYTES", 0)
    assert drop_unmatched(lines, "header", keys).count() == 4


def test_journals_are_staged_with_an_audit_copy(spark, sf001, tmp_path):
    out = str(tmp_path)
    rows = jobs.carry_forward_central_journal(spark, sf001, out=out, run_id="x").count()
    for name in ("journal_staging", "journal_audit"):
        assert read_run(spark, os.path.join(out, name), "x").count() == rows


def test_attachments_continue_the_numbers_of_their_record(spark):
    stored = spark.createDataFrame([("a", 1, 4), ("a", 1, None)], "reference_table string, reference_id long, sequence int")
    uploads = spark.createDataFrame([(5, "a", 1), (6, "a", 1), (7, "b", 1), (8, "a", 0), (9, "a", None)],
                                    "id long, reference_table string, reference_id long")
    assert {r.id: r.sequence for r in assign_sequence(uploads, stored).collect()} == {5: 5, 6: 6, 7: 1, 8: None, 9: None}


def test_every_upload_is_stored_once(spark, folder, tmp_path):
    rows = jobs.attachment_ingest(spark, folder, out=str(tmp_path))
    assert rows.count() == Ledger(spark, folder).attachment_upload.count() > 0


def test_returns_are_cut_from_lots_that_need_no_further_joins(spark, sf001, tmp_path, monkeypatch):
    plans, cut = [], B.cut_returns

    def watched(lots, returns):
        plans.append(lots._jdf.queryExecution().optimizedPlan().toString())
        return cut(lots, returns)

    monkeypatch.setattr(B, "cut_returns", watched)
    jobs.lot_settlement_run(spark, sf001, out=str(tmp_path), run_id="x")
    assert len(plans) == 1 and "Join" not in plans[0]
