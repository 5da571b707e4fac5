"""Posting runs against a plain version in Python, and what a stopped run leaves."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fiscalspark import jobs
from fiscalspark.plans import checks, posting
from fiscalspark.plans import journals as J
from fiscalspark.schemas import TABLES
from fiscalspark.sources.sinks import read_run
from fiscalspark.sources.tables import Ledger

PENDING = {"RECEIPT": "R", "RECEIPT_EXTRA": "R", "TRANSFER": "80101", "RETURN": "80101"}
POOL = ("department_id", "cost_center_id", "budget_year", "category_id")


@pytest.fixture(params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def rows(folder, name):
    return [{k: None if v == "" else v for k, v in r.items()} for r in pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()]


def pool(row):
    return tuple(row[c] for c in POOL)


def post_by_loop(folder):
    """Outcome, new status and journal lines of every pending line, document by document."""
    lines = {r["movement_id"]: r for r in rows(folder, "fund_movement") if r["doc_kind"] in PENDING}
    headers = {r["id"] for r in rows(folder, "budget_request") if r["request_type"] == 2}
    rules = Counter(r["category_id"] for r in rows(folder, "expense_rule"))
    blank = {r["doc_id"] for r in lines.values()
             if any(r[f] is None or not str(r[f]).strip() for f in checks.REQUIRED_FIELDS[r["doc_kind"]])}
    pending = sorted((r for r in lines.values() if r["status"] == PENDING[r["doc_kind"]]), key=lambda r: r["movement_id"])
    outcomes = {r["movement_id"]: "no_header" if r["doc_kind"] == "RECEIPT_EXTRA" and r["doc_id"] not in headers
                else "blocked" if r["doc_id"] in blank else "posted" for r in pending}

    lots = defaultdict(list)
    for r in sorted(rows(folder, "fund_lot"), key=lambda r: r["id"]):
        if r["lot_type"] not in ("T", "R"):
            lots[pool(r)].append(r)
    ready = [r for r in pending if outcomes[r["movement_id"]] == "posted"]
    wanted = defaultdict(int)
    for r in ready:
        if r["doc_kind"] == "TRANSFER" and (r["amount"] or 0) > 0:
            wanted[pool(r)] += r["amount"]
    for key, rest in wanted.items():
        for lot in lots[key]:
            free = (lot["allocated"] or 0) - (lot["transferred"] or 0)
            taken = rest if lot is lots[key][-1] else min(max(free, 0), rest)
            lot["balance"], rest = free - taken, rest - taken
    left = {key: sum(lot["balance"] or 0 for lot in some) for key, some in lots.items()}
    for r in ready:
        if r["doc_kind"] == "RETURN":
            if 0 < (r["amount"] or 0) <= left.get(pool(r), 0):
                left[pool(r)] -= r["amount"]
            else:
                outcomes[r["movement_id"]] = "rejected"
    new = {"RECEIPT": "C", "RECEIPT_EXTRA": "C", "TRANSFER": "80201", "RETURN": "80201"}
    return Counter((r["movement_id"], r["doc_id"], r["doc_kind"], o, new[r["doc_kind"]] if o == "posted" else r["status"],
                    max(1, rules[r["category_id"]]) if o == "posted" else 0) for r in pending for o in [outcomes[r["movement_id"]]])


def test_posting_run_matches_a_plain_loop(spark, folder, tmp_path):
    out = str(tmp_path)
    found = jobs.pending_document_posting_run(spark, folder, out=out, run_id="x")
    assert Counter(map(tuple, found.collect())) == post_by_loop(folder)
    posted = sum(r.journal_lines for r in found.collect())
    assert posted == read_run(spark, os.path.join(out, "journal_audit"), "x").count() > 0
    lots = spark.read.parquet(os.path.join(out, "next_ledger", "run_id=x", "fund_lot.parquet"))
    admitted = found.where("doc_kind = 'RETURN' AND outcome = 'posted'").count()
    assert lots.count() == spark.read.parquet(os.path.join(folder, "fund_lot.parquet")).count() + admitted
    assert read_run(spark, os.path.join(out, "posting_findings"), "x").count() == found.where("outcome != 'posted'").count()


def test_a_stopped_run_changes_no_status_and_can_be_repeated(spark, sf001, tmp_path, monkeypatch):
    out = str(tmp_path)

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped, pytest.raises(KeyboardInterrupt):
        stopped.setattr(posting, "sink_journal", stop)
        jobs.document_confirmation_status(spark, sf001, out=out, run_id="x")
    changes = spark.range(1)
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        posting.write_statuses(changes, out, "document_status", "x")
    assert not os.path.exists(os.path.join(out, "document_status"))

    first = jobs.document_confirmation_status(spark, sf001, out=out, run_id="x").collect()
    lines = read_run(spark, os.path.join(out, "journal_audit"), "x").count()
    again = jobs.document_confirmation_status(spark, sf001, out=out, run_id="x").collect()
    assert Counter(first) == Counter(again) and len(first) <= lines == read_run(spark, os.path.join(out, "journal_audit"), "x").count()

    spark.range(3).write.mode("overwrite").parquet(os.path.join(out, "journal_audit", "run_id=x"))
    with pytest.raises(RuntimeError, match="not complete"):
        posting.write_statuses(changes, out, "document_status", "x")


def journals(tables, movements):
    """The journal of all documents, and those of each kind."""
    rules, accounts, config, codes = tables.expense_rule, tables.bank_account, tables.system_config, tables.budget_code
    return J.document_journal(movements, rules, accounts, config, codes), [
        J.receipt_journal(movements, rules, config, codes), J.receipt_journal(movements, rules, config, codes, supplementary=True),
        J.allocation_transfer_journal(movements, rules, accounts, config), J.return_journal(movements, rules, config)]


def test_document_journal_reads_the_movements_for_all_kinds_at_once(spark, folder):
    tables = Ledger(spark, folder)
    journal, parts = journals(tables, tables.movements(*PENDING))
    plan = journal._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "fund_movement" in line for line in plan.split("\n")) == 2
    assert Counter(map(tuple, journal.collect())) == Counter(tuple(r) for p in parts for r in p.collect())


def test_document_journal_keeps_kinds_apart(spark, sf001):
    tables = Ledger(spark, sf001)
    code = next(r for r in rows(sf001, "budget_code") if r["source_id"] and None not in r.values())
    coding = {k: code[k] for k in ("budget_year", "product_id", "activity_id", "category_id", "source_id")}
    # Made-up lines: documents of every kind share their ids, lines come twice, and some values are missing.
    lines = [{"movement_id": n, "doc_id": 1, "doc_kind": kind, "status": status, "budget_code": "own", **coding, **gap}
             for kind, status in PENDING.items() for n, gap in enumerate(({}, {"source_id": None}, {"category_id": None}, {"status": None})) for _ in "ab"]
    movements = spark.createDataFrame([tuple(r.get(f) for f in TABLES["fund_movement"].names) for r in lines], TABLES["fund_movement"])
    journal, parts = journals(tables, movements)
    found = journal.collect()
    assert Counter(map(tuple, found)) == Counter(tuple(r) for p in parts for r in p.collect())
    rules = sum(r["category_id"] == code["category_id"] for r in rows(sf001, "expense_rule")) or 1
    assert Counter(r.transfertype for r in found) == dict.fromkeys({r.transfertype for r in found}, 2 * rules + 1) and len({r.transfertype for r in found}) == 4
    assert {r.segment9 for r in found if r.actual_flag == "E"} == {"own"}
    assert code["code"] in {r.segment9 for r in found if r.actual_flag == "B"}
