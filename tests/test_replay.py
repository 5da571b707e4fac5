"""The lot replay agrees with a plain loop that walks every lot's movements in
time order, on the regular snapshot and on the snapshot with nulls and repeats."""

import decimal
import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from fiscalspark import jobs

ZERO = decimal.Decimal("0.00")


def _rows(root, name, cols):
    t = pq.read_table(os.path.join(root, f"{name}.parquet"), columns=cols).to_pylist()
    return [{k: (None if v == "" else v) for k, v in r.items()} for r in t]


def _replay_by_loop(root):
    lots = {r["id"]: r["balance"] for r in _rows(root, "fund_lot", ["id", "balance"])}
    seen = {}
    for r in _rows(root, "fund_movement", ["movement_id", "doc_kind", "status", "lot_id", "to_lot_id",
                                           "ref_movement_id", "amount", "released_amount", "doc_date",
                                           "created_on"]):
        seen.setdefault(r["movement_id"], r)
    events = []

    def add(m, lot, delta):
        if lot is not None and delta is not None and lot in lots:
            when = m["doc_date"] if m["doc_date"] is not None else m["created_on"]
            events.append((lot, when, m["movement_id"], delta))

    for m in seen.values():
        kind, amt = m["doc_kind"], m["amount"]
        if m["status"] != "80201":
            continue
        if kind in ("RESERVE", "PAYMENT", "ADJUST") and amt is not None:
            if kind == "RESERVE":
                add(m, m["lot_id"], -amt)
            elif kind == "PAYMENT":
                add(m, m["lot_id"], (m["released_amount"] or ZERO) - amt)
            else:
                add(m, m["lot_id"], -amt)
                add(m, m["to_lot_id"], amt)
        elif kind == "CUT" and amt is not None:
            add(m, m["lot_id"], -amt)
        elif kind == "CANCEL":
            ref = seen.get(m["ref_movement_id"])
            if ref is not None and ref["doc_kind"] in ("RESERVE", "PAYMENT"):
                if ref["doc_kind"] == "RESERVE":
                    delta = ref["amount"] or ZERO
                else:
                    delta = (ref["amount"] or ZERO) - (ref["released_amount"] or ZERO)
                add(m, ref["lot_id"], delta)
    per_lot = defaultdict(list)
    for lot, when, mid, delta in events:
        per_lot[lot].append((when, mid, delta))
    out = {}
    for lot, evs in per_lot.items():
        evs.sort(key=lambda e: (e[0], e[1]))
        opening = lots[lot]
        bal = opening if opening is not None else ZERO
        low = None
        for _, _, delta in evs:
            bal += delta
            low = bal if low is None else min(low, bal)
        total = sum((d for _, _, d in evs), ZERO)
        out[lot] = (opening, len(evs), total, (opening or ZERO) + total, low, max(e[0] for e in evs))
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_replay_matches_a_plain_loop(spark, data_dir, which):
    root = os.path.join(data_dir, which)
    expected = _replay_by_loop(root)
    got = {r["lot_id"]: (r["opening_balance"], r["movements"], r["delta"], r["final_balance"],
                         r["lowest_balance"], r["last_movement_on"])
           for r in jobs.lot_balance_replay(spark, root).collect()}
    assert len(expected) > 0
    assert got == expected
