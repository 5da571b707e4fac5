"""Cases in which an earlier version lost or mixed up rows. All rows are made up for the tests."""
import datetime as dt
import os
from decimal import Decimal

from fiscalspark.operators.sync import sync_children
from fiscalspark.plans.balances import recut_lots
from fiscalspark.plans.codes import pivot_expense_rules
from fiscalspark.plans.runs import receipt_confirmation_run
from fiscalspark.schemas import TABLES
from fiscalspark.sources.sinks import read_run, write_run


def table(spark, name, *rows):
    schema = TABLES[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)


def test_run_without_rows_replaces_the_earlier_rows(spark, tmp_path):
    path = str(tmp_path)
    empty = spark.createDataFrame([], "x int")
    write_run(empty, path, "first")
    assert read_run(spark, path, "first").schema == empty.schema
    write_run(spark.createDataFrame([(1,)], "x int"), path, "again")
    write_run(empty, path, "again")
    assert read_run(spark, path, "again").collect() == []


def test_submitted_null_overwrites_the_stored_value(spark):
    stored = spark.createDataFrame([(1, "a", "old")], "parent int, k string, v string")
    submitted = spark.createDataFrame([(1, "a", None)], "parent int, k string, v string")
    assert [r.v for r in sync_children(stored, submitted, submitted, "parent", ["k"]).collect()] == [None]


def test_lots_that_only_got_money_back_are_written(spark):
    restored = spark.createDataFrame([(1, Decimal(5), Decimal(0)), (2, Decimal(7), Decimal(0))],
                                     "id long, balance decimal(18,2), refunded decimal(18,2)")
    touched = spark.createDataFrame([(1,)], "lot_id long")
    cut = spark.createDataFrame([(2, Decimal(3))], "lot_id long, cut_total decimal(18,2)")
    assert {r.lot_id: r.balance_new for r in recut_lots(restored, touched, cut).collect()} == {1: 5, 2: 4}


def test_category_with_two_rules_gets_one_of_them_whole(spark):
    rules = {1: {8: "b", 10: "x", 11: "q"}, 2: {8: "a", 10: "y", 11: "p"}}
    long = spark.createDataFrame([(7, r, n, v) for r, s in rules.items() for n, v in s.items()],
                                 "category_id long, rule_id long, segment_num int, segment_value string")
    assert [(r.expense_type, r.account_no, r.sub_account_no) for r in pivot_expense_rules(long).collect()] == [("b", "x", "q")]


def test_receipt_run_keeps_lots_of_confirmed_documents(spark, tmp_path):
    now = dt.datetime(2025, 3, 1)
    line = {"doc_kind": "RECEIPT", "budget_year": 2568, "period_id": 4, "round_no": 1, "quarter": 1, "unit_code": "0001",
            "department_id": "3100100000", "cost_center_id": "1", "plan_id": 1, "product_id": 1, "activity_id": "1", "source_id": "100",
            "budget_code": "1" * 20, "amount": Decimal(10), "doc_date": now, "created_by": 1, "created_on": now}
    lines = table(spark, "fund_movement", line | {"movement_id": 1, "doc_id": 1, "status": "C", "category_id": 1001},
                  line | {"movement_id": 2, "doc_id": 2, "status": "R", "category_id": 1002})
    lot = {"id": 9, "period_id": 4, "lot_type": "G", "department_id": "3100100000", "created_on": now, "created_by": 1,
           "plan_id": 1, "product_id": 1, "activity_id": "1", "source_id": "100", "category_id": 1001}
    out = str(tmp_path)
    receipt_confirmation_run(table(spark, "fund_lot", lot), lines, table(spark, "expense_rule"), table(spark, "system_config"), table(spark, "budget_code"), out, "r")
    actions = {r.category_id: r.action for r in read_run(spark, os.path.join(out, "receipt_lot_sync"), "r").collect()}
    assert actions == {1001: "update", 1002: "insert"}
