"""Worked cases on small tables built here: one central line, code splitting,
category merge, fan-out, drawdowns, returns, synchronisation and numbering.

Every ledger row in this file (departments, accounts, transfer numbers, amounts)
is made up for the tests."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fiscalspark.functions import split_account_code
from fiscalspark.plans import balances as B
from fiscalspark.schemas import TABLES

AS_OF = dt.datetime(2026, 4, 22)
TS = dt.datetime(2025, 9, 30, 13, 4, 5)


def table(spark, name, rows):
    """Rows given as dicts; missing columns are NULL."""
    schema = TABLES[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def central_inputs(spark, banks=1, batches=(), ledger=True):
    res = table(spark, "reservation", [dict(id=1, budget_year=2568, department_id="2900600000",
                                            cost_center_id="2900600001", source_id="200", transfer_no="68110001",
                                            transfer_date=TS, region="C", interface_round=1, created_on=TS)])
    line = table(spark, "reservation_category", [dict(id=10, reservation_id=1, budget_year=2568, category_id=5,
                                                      plan_id=20000, product_id=21000, activity_id="21100",
                                                      reserved_amount=D("48900.00"), created_on=TS)])
    rules = table(spark, "expense_rule", [dict(category_id=5, expense_type="231001", account_no="1205030106",
                                               sub_account_no="000651")])
    cats = table(spark, "category", [dict(id=5, name="Office")])
    bank_rows = [dict(id=100 + k, reservation_id=1, giver_account_id=1, receiver_account_id=2) for k in range(banks)]
    bank = table(spark, "reservation_bank", bank_rows)
    accts = table(spark, "bank_account", [dict(id=1, cash_account="12011", account_name="giver"),
                                          dict(id=2, cash_account="12012", account_name="receiver")])
    cfg = [dict(config_key="FinalBudgetName", config_value="BG_FINAL_WEB")]
    if ledger:
        cfg.append(dict(config_key="Ledger", config_value="2021"))
    config = table(spark, "system_config", cfg)
    reg = table(spark, "batch_registry", [dict(round_no="68110001", interface_type="O", batch_name=b)
                                          for b in batches])
    return res, line, rules, cats, bank, accts, config, reg


def test_account_code_round_trip_and_empty_tokens(spark):
    toks = ["2900600000", "2900600001", "68", "100", "20000", "21000", "21100", "241001",
            "29006630001004100206", "1211010102", "500001", "00", "000"]
    df = spark.createDataFrame([(".".join(toks),), ("a..c",), (None,)], "code string")
    got = [r.t for r in df.select(split_account_code("code").alias("t")).collect()]
    assert got[0] == toks and got[1] == ["a", "c"] and got[2] == []


def test_plan_segment_padding(spark):
    from fiscalspark.functions import plan_segment

    df = spark.createDataFrame([(90000,), (None,), (7,), (123456,)], "p int")
    assert [r.s for r in df.select(plan_segment("p").alias("s")).collect()] == ["00000", "00000", "00007", "12345"]


def lots_and_moves(spark, lots, moves):
    lot_rows = [dict(id=i, department_id="D", cost_center_id="C", budget_year=2568, category_id=1,
                     lot_type=t, allocated=D(a), balance=D(a), transferred=D("0"), created_on=TS)
                for i, a, t in lots]
    move_rows = [dict(movement_id=m, doc_id=d, doc_kind=k, status="80101", department_id="D", cost_center_id="C",
                      budget_year=2568, category_id=1, amount=D(a), created_by=1, created_on=TS)
                 for m, d, k, a in moves]
    return table(spark, "fund_lot", lot_rows), table(spark, "fund_movement", move_rows)


def test_transfer_drawdown_last_lot_goes_negative(spark):
    lots, moves = lots_and_moves(spark, [(1, "100", "G"), (2, "50", "G"), (3, "30", "G")],
                                 [(1, 1, "TRANSFER", "200")])
    out = {r.lot_id: r for r in B.transfer_drawdown(lots, moves)[0].collect()}
    assert [out[i].taken for i in (1, 2, 3)] == [D("100"), D("50"), D("50")]
    assert [out[i].balance_new for i in (1, 2, 3)] == [D("0"), D("0"), D("-20")]


def test_returns_admit_cut_and_pool(spark):
    lots, moves = lots_and_moves(spark, [(1, "100", "G"), (2, "50", "G"), (3, "30", "G"), (4, "999", "T")],
                                 [(11, 1, "RETURN", "120"), (12, 2, "RETURN", "100"), (13, 3, "RETURN", "40")])
    res = B.return_drawdown(lots, moves)
    assert sorted(r.movement_id for r in res["rejected"].collect()) == [12]
    bal = {r.lot_id: r.balance_new for r in res["lots"].collect()}
    assert bal == {1: D("0"), 2: D("0"), 3: D("20")}
    cuts = sorted((r.movement_id, r.lot_id, r.amount) for r in res["cuts"].collect())
    assert cuts == [(11, 1, D("100")), (11, 2, D("20")), (13, 2, D("30")), (13, 3, D("10"))]
    pools = {r.movement_id: r.amount for r in
             B.return_pools(res["admitted"], res["cuts"], B.return_lines(moves)).collect()}
    assert pools == {11: D("120"), 13: D("40")}


def test_editing_a_return_restores_then_cuts_again(spark):
    # After the first return took 100 from lot 1 and 20 from lot 2, it is edited to 60.
    lots, _ = lots_and_moves(spark, [(1, "0", "G"), (2, "30", "G"), (3, "30", "G")], [])
    moves = table(spark, "fund_movement", [
        dict(movement_id=21, doc_id=1, doc_kind="CUT", lot_id=1, amount=D("100"), created_by=1, created_on=TS),
        dict(movement_id=22, doc_id=1, doc_kind="CUT", lot_id=2, amount=D("20"), created_by=1, created_on=TS),
        dict(movement_id=23, doc_id=1, doc_kind="RETURN", status="80101", department_id="D", cost_center_id="C",
             budget_year=2568, category_id=1, amount=D("60"), created_by=1, created_on=TS)])
    out = {r.lot_id: r.balance_new for r in B.return_reapply(lots, moves)["lots"].collect()}
    assert out == {1: D("40"), 2: D("50")}


@pytest.mark.parametrize("ids", [1_000_000, 7])
def test_admission_matches_a_plain_loop(spark, monkeypatch, ids):
    """Admissions are those of a loop in id order, also if pools are divided into many chunks."""
    import random

    from fiscalspark.operators import drawdown, numbering

    monkeypatch.setattr(numbering, "CHUNK_IDS", ids)
    monkeypatch.setattr(drawdown, "CHUNK_IDS", ids)
    rnd = random.Random(7)
    lots, moves, expected = [], [], {}
    lid = mid = 0
    # The last pools have long tails of small returns after several overflows, and of rejected ones.
    shapes = [(rnd.randint(0, 4), rnd.randint(0, 6), 120) for _ in range(30)] + [(3, 600, 40), (40, 600, 900)]
    for pool, (n_lots, n_moves, top) in enumerate(shapes):
        caps = [rnd.randint(-20, 100) for _ in range(n_lots)]
        for c in caps:
            lid += 1
            lots.append(dict(id=lid, department_id=f"D{pool}", cost_center_id="C", budget_year=2568, category_id=1,
                             lot_type="G", balance=D(c), created_on=TS))
        remaining = sum(caps)
        for _ in range(n_moves):
            mid += 1
            a = rnd.randint(1, top)
            moves.append(dict(movement_id=mid, doc_id=mid, doc_kind="RETURN", department_id=f"D{pool}",
                              cost_center_id="C", budget_year=2568, category_id=1, amount=D(a), created_by=1,
                              created_on=TS))
            if a <= remaining:
                remaining -= a
                expected[mid] = a
    res = B.return_drawdown(table(spark, "fund_lot", lots), table(spark, "fund_movement", moves))
    got = {r.movement_id: int(r.amount) for r in
           res["cuts"].groupBy("movement_id").agg(F.sum("amount").alias("amount")).collect()}
    assert got == expected
    assert res["admitted"].count() == len(expected)


def test_a_small_pool_is_settled_at_once_however_far_apart_its_ids_lie(spark, monkeypatch):
    from fiscalspark.operators import drawdown

    rounds, settle = [], drawdown._admission_round
    monkeypatch.setattr(drawdown, "_admission_round", lambda *args: rounds.append(1) or settle(*args))
    demands = spark.createDataFrame([("a", k * drawdown.CHUNK_IDS, D(x)) for k, x in enumerate((60, 50, 30, 20, 8, 5))],
                                    "pool string, movement_id long, amount decimal(18,2)")
    balance = spark.createDataFrame([("a", D(100))], "pool string, available decimal(28,2)")
    admitted = drawdown.admit_in_order(demands, balance, ["pool"])
    assert sorted(r.movement_id // drawdown.CHUNK_IDS for r in admitted.collect()) == [0, 2, 4]
    assert len(rounds) == 1


def test_lots_that_got_cuts_back_are_joined_once(spark):
    lots, _ = lots_and_moves(spark, [(1, "0", "G"), (2, "30", "G")], [])
    cuts = spark.createDataFrame([(1, D(5))], "lot_id long, amount decimal(18,2)")
    restored, touched = B.restore_cuts(lots, cuts)
    assert {r.id: r.balance for r in restored.collect()} == {1: 5, 2: 30} and [r.lot_id for r in touched.collect()] == [1]
    assert "Join" not in restored._jdf.queryExecution().optimizedPlan().toString()


def test_a_pool_of_tiny_amounts_is_spread_evenly(spark):
    from fiscalspark.operators.numbering import equal_chunks, running_within_groups

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = spark.range(1_000_000).selectExpr("id % 50 = 0 AS other", "cast(id / 1000000 AS decimal(28,6)) AS pos", "id")
        dealt = equal_chunks(rows, ["other"], ["pos", "id"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    sizes = [r["count"] for r in dealt.groupBy("chunk").count().collect()]
    assert len(sizes) == 8 and max(sizes) < 1.5 * min(sizes)
    counted = running_within_groups(dealt, ["other"], ["pos", "id"], chunk=F.col("chunk"), row_number="n")
    assert counted.where("NOT other AND n != id - floor(id / 50)").count() == counted.where("other AND n != id / 50 + 1").count() == 0
