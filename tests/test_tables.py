"""Scan filters on text columns: the kept rows, blanks read as NULL, and the
filter reaching the Parquet scan."""

import tempfile

import pytest

from fiscalspark.schemas import TABLES
from fiscalspark.sources.tables import Ledger, read_table, table_path


def _write(spark, root, name, rows):
    schema = TABLES[name]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    spark.createDataFrame(full, schema).coalesce(1).write.parquet(table_path(root, name))


@pytest.fixture(scope="module")
def snapshot(spark):
    root = tempfile.mkdtemp(prefix="tables-")
    # Made-up lots: two of type G, one of another type, one blank, one NULL, one padded.
    _write(spark, root, "fund_lot", [
        {"id": 1, "lot_type": "G", "department_id": ""},
        {"id": 2, "lot_type": "G", "department_id": "D1"},
        {"id": 3, "lot_type": "R"},
        {"id": 4, "lot_type": ""},
        {"id": 5, "lot_type": None},
        {"id": 6, "lot_type": "G "},
    ])
    _write(spark, root, "fund_movement", [
        {"movement_id": 10, "doc_kind": "RECEIPT"},
        {"movement_id": 11, "doc_kind": "TRANSFER"},
        {"movement_id": 12, "doc_kind": ""},
        {"movement_id": 13, "doc_kind": None},
    ])
    return root


def _pushed(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line.split("PushedFilters:")[1].split("], ")[0] for line in plan.split("\n") if "PushedFilters:" in line]


def test_lots_keep_only_the_named_types(spark, snapshot):
    df = Ledger(spark, snapshot).lots("G")
    assert sorted((r.id, r.department_id) for r in df.collect()) == [(1, None), (2, "D1")]
    assert any("EqualTo(lot_type,G)" in p for p in _pushed(df))


def test_movements_keep_only_the_named_kinds(spark, snapshot):
    df = Ledger(spark, snapshot).movements("RECEIPT", "TRANSFER")
    assert sorted(r.movement_id for r in df.collect()) == [10, 11]
    assert any("In(doc_kind" in p for p in _pushed(df))


def test_unfiltered_read_turns_blanks_into_null(spark, snapshot):
    rows = {r.id: r.lot_type for r in Ledger(spark, snapshot).fund_lot.collect()}
    assert rows == {1: "G", 2: "G", 3: "R", 4: None, 5: None, 6: "G "}


@pytest.mark.parametrize("values", [(), ("",), (" ",), (None,)])
def test_blank_filter_values_are_refused(spark, snapshot, values):
    with pytest.raises(ValueError):
        read_table(spark, snapshot, "fund_lot", where={"lot_type": values})


def test_raw_read_keeps_blanks(spark, snapshot):
    rows = {r.id: r.lot_type for r in read_table(spark, snapshot, "fund_lot", raw=True).collect()}
    assert rows[4] == "" and rows[5] is None
