"""Confirmation runs and writes: reruns leave the same tables, statuses follow
the journal, and the movement stream counts every line once across restarts."""

import os
import shutil
import tempfile

from pyspark.sql import functions as F

from fiscalspark import jobs
from fiscalspark.sources.sinks import read_run, write_run
from fiscalspark.streaming.movements import read_lot_balances, run_lot_balance_stream


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_year_end_run_is_idempotent(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    first = rows(jobs.year_end_carry_forward_run(spark, sf001, run_id="r1", out=out))
    again = rows(jobs.year_end_carry_forward_run(spark, sf001, run_id="r1", out=out))
    assert first == again
    staged = read_run(spark, os.path.join(out, "journal_staging"), "r1")
    audit = read_run(spark, os.path.join(out, "journal_audit"), "r1")
    assert rows(staged) == rows(audit) == first
    central = jobs.carry_forward_central_journal(spark, sf001).count()
    regional = jobs.carry_forward_regional_journal(spark, sf001).count()
    assert len(first) == central + regional


def test_interface_union_keeps_every_part(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    union = jobs.interface_journal_union(spark, sf001, run_id="u1", out=out)
    parts = [jobs.carry_forward_central_journal, jobs.carry_forward_regional_journal, jobs.receipt_journal,
             jobs.supplementary_receipt_journal, jobs.allocation_transfer_journal, jobs.return_journal]
    assert union.count() == sum(p(spark, sf001).count() for p in parts)
    central = jobs.carry_forward_central_journal(spark, sf001)
    assert rows(union.where(F.col("transfertype") == "CARRYFWD")) == rows(central)


def test_transfer_run_posts_unblocked_documents(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    status = jobs.transfer_confirmation_run(spark, sf001, run_id="t1", out=out)
    got = {r.doc_id: r for r in status.collect()}
    journal = read_run(spark, os.path.join(out, "journal_staging"), "t1")
    counts = {int(r.attribute4): r.n for r in journal.groupBy("attribute4").agg(F.count("*").alias("n")).collect()}
    for doc, r in got.items():
        if r.outcome == "posted":
            assert r.new_status == "80201" and r.journal_lines == counts.get(doc, 0)
        else:
            assert r.new_status == "80101" and r.journal_lines == 0 and doc not in counts
    again = {r.doc_id: tuple(r) for r in jobs.transfer_confirmation_run(spark, sf001, run_id="t1", out=out).collect()}
    assert again == {d: tuple(r) for d, r in got.items()}


def test_return_run_cuts_only_admitted_unblocked_lines(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    status = jobs.return_save_and_confirm_run(spark, sf001, run_id="x1", out=out).collect()
    assert all(not (r.blocked and r.admitted) for r in status)
    assert all((r.cut_total > 0) == r.admitted for r in status)
    assert all(r.new_status == "80201" for r in status if r.admitted)


def test_plan_run_confirms_whole_plan_or_nothing(spark, sf001):
    out = tempfile.mkdtemp(prefix="run-")
    status = jobs.plan_confirmation_run(spark, sf001, year=2568, form_type=2, run_id="p1", out=out).collect()
    assert len({r.new_status for r in status}) == 1


def test_stream_restart_counts_lines_once(spark, sf001):
    work = tempfile.mkdtemp(prefix="stream-")
    src = os.path.join(work, "in")
    os.makedirs(src)
    full = spark.read.parquet(os.path.join(sf001, "fund_movement.parquet"))
    # The extract arrives in two files; the second repeats a slice of the first.
    a, b = full.randomSplit([0.5, 0.5], seed=3)
    a.write.parquet(os.path.join(work, "a"))
    b.unionByName(a.limit(50)).write.parquet(os.path.join(work, "b"))
    for i, p in enumerate(_parts(os.path.join(work, "a"))):
        shutil.copy(p, os.path.join(src, f"fund_movement_1_{i}.parquet"))
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    run_lot_balance_stream(spark, src, out, ckpt)
    for i, p in enumerate(_parts(os.path.join(work, "b"))):
        shutil.copy(p, os.path.join(src, f"fund_movement_2_{i}.parquet"))
    run_lot_balance_stream(spark, src, out, ckpt)
    streamed = rows(read_lot_balances(spark, out))
    batch = rows(jobs.B.net_lot_deltas(full))
    assert streamed == batch
    # Only movements that change a balance are remembered, each once.
    operators = {r.operatorName: r.operatorId for r in spark.read.format("state-metadata").load(ckpt).collect()}
    kept = spark.read.format("statestore").option("operatorId", operators["dedupe"]).load(ckpt).count()
    changes = full.where("status = '80201' AND amount IS NOT NULL AND doc_kind IN ('RESERVE', 'PAYMENT', 'ADJUST')")
    assert kept == changes.select("movement_id").distinct().count() > 0


def _parts(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".parquet"))


def test_rerun_replaces_only_its_own_partition(spark):
    work = tempfile.mkdtemp(prefix="runs-")
    path = os.path.join(work, "staging")
    first = spark.createDataFrame([(1,), (2,)], "x int")
    second = spark.createDataFrame([(3,)], "x int")
    write_run(first, path, "a")
    write_run(second, path, "b")
    write_run(spark.createDataFrame([(4,)], "x int"), path, "a")
    assert sorted(r.x for r in read_run(spark, path, "a").collect()) == [4]
    assert sorted(r.x for r in read_run(spark, path, "b").collect()) == [3]
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == "STATIC"
