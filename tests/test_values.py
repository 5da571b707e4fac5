"""Values of small jobs on made-up rows, journal comparison by checksums, and the bucketed movement table."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fiscalspark import jobs
from fiscalspark.operators.sync import merge_by_key
from fiscalspark.plans import checks
from fiscalspark.plans.tree import leaf_category_rows
from fiscalspark.schemas import TABLES
from fiscalspark.sources.change_requests import flatten_change_requests
from fiscalspark.sources.tables import Ledger

NOW = dt.datetime(2025, 9, 30)


def table(spark, name, *rows):
    return spark.createDataFrame([tuple(r.get(f) for f in TABLES[name].names) for r in rows], TABLES[name])


def test_change_requests_are_flattened(spark):
    made_up = ['{"budgetYear": 2568, "budgetFormTypeId": 1, "items": [{"productId": 3, "activitycodeId": " ", "categoryId": 5, '
               '"oldBudgetcodeid": "a", "newBudgetcodeid": "b"}, {"categoryId": 6}]}', "no json", '{"budgetYear": 2569}']
    rows = flatten_change_requests(spark.createDataFrame([(j,) for j in made_up], "json string")).collect()
    assert [tuple(r) for r in rows] == [(2568, 1, 3, None, 5, "a", "b"), (2568, 1, None, None, 6, None, None)]


def test_leaf_rows_of_the_budget_tree(spark):
    nodes = spark.createDataFrame([(1, None, "plan", None), (2, 1, "product", None), (5, 2, "category", 5), (6, 2, "category", 5)],
                                  "node_id long, parent_id long, level string, category_id long")
    assert [r.node_id for r in leaf_category_rows(nodes).collect()] == [5]


def test_journals_are_compared_by_checksums(spark):
    left = spark.range(10_000).selectExpr("id", "id % 7 AS a", "cast(NULL AS string) AS b")
    right = left.where("id != 5").withColumn("a", F.when(F.col("id") == 77, 9).otherwise(F.col("a"))).repartition(3)
    found = {r["column"]: r.differing for r in checks.journal_diff(left, right, ["id"]).collect()}
    assert found == {"a": 1, "b": 0, "__left_only": 1, "__right_only": 0, "__matched": 9_999}
    same = {r["column"]: r.differing for r in checks.journal_diff(left, left.repartition(3), ["id"]).collect()}
    assert same == {"a": 0, "b": 0, "__left_only": 0, "__right_only": 0, "__matched": 10_000}
    buckets = left.withColumn("bucket", F.col("id") % 64)
    assert checks.differing_buckets(buckets, buckets.repartition(5), ["id", "a"]).where("differ").count() == 0


@pytest.mark.parametrize("times", [2])
def test_payments_from_the_merged_table_need_no_shuffle_by_movement(spark, sf001, tmp_path, times):
    extract, path = Ledger(spark, sf001).fund_movement, str(tmp_path / "movements")
    for _ in range(times):  # the second merge adds nothing
        merged = merge_by_key(spark, extract.limit(1000), path, "movement_id")
        merged = merge_by_key(spark, extract, path, "movement_id")
        assert merged.count() == extract.select("movement_id").distinct().count()
    paid = jobs.lot_payments(spark, sf001, out=str(tmp_path), movements=merged)
    plan = paid._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(movement_id" not in plan and "hashpartitioning(lot_id" in plan
    assert "hashpartitioning(movement_id" in jobs.lot_payments(spark, sf001, out=str(tmp_path))._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(str, paid.collect())) == sorted(map(str, jobs.lot_payments(spark, sf001, out=str(tmp_path)).collect()))
    assert os.path.exists(path)
