"""Fund-lot balance jobs: available funds, drawdowns, returns, adjustments,
reservations, payments, cancellations, recomputation and replay.

Every job takes the lot table and the fund-movement extract and returns new
per-lot values; the caller writes them as a new snapshot. Movement lines are
counted once per movement id (the extract re-sends exact copies).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark import settings
from fiscalspark.operators.drawdown import admit_in_order, fill_lots, overlap_cuts, pool_demand_without_lots
from fiscalspark.operators.joins import join_null_safe
from fiscalspark.operators.movements import (
    eligible_lots,
    money,
    money_sum,
    of_kind,
    once_per_movement,
    pool_cols,
    posted,
    z,
)
from fiscalspark.operators.numbering import equal_chunks, running_within_groups
from fiscalspark.session import checkpoint_root

POOL = pool_cols()


def _zero28():
    return F.lit(0).cast("decimal(28,2)")


# --- pools -----------------------------------------------------------------

def available_balance(lots: DataFrame) -> DataFrame:
    """Summed balance of eligible lots per pool (NULL pool values form their own group)."""
    return (eligible_lots(lots).groupBy(*POOL)
            .agg(money_sum("balance").alias("available"), F.count(F.lit(1)).alias("lots")))


def first_lot_per_pool(lots: DataFrame) -> DataFrame:
    """The eligible lot with the smallest id of each pool, with its balance."""
    return (eligible_lots(lots).groupBy(*POOL)
            .agg(F.min("id").alias("lot_id"), F.min_by("balance", "id").alias("balance")))


def balance_recompute_gap(lots: DataFrame) -> DataFrame:
    """Balance recomputed as received - transferred - reserved, and its gap to the stored one."""
    expected = z("received") - z("transferred") - z("reserved")
    return lots.select(F.col("id").alias("lot_id"), money(expected).alias("expected"),
                       F.col("balance").alias("stored"),
                       money(F.col("balance") - expected).alias("gap"))


def pending_demand(movements: DataFrame, kinds=("TRANSFER", "RETURN")) -> DataFrame:
    """Saved (not yet confirmed) transfer and return lines, once per movement."""
    m = once_per_movement(of_kind(movements, *kinds))
    return m.where(F.col("status") == F.lit(settings.SAVED))


def funds_sufficiency(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Pools whose eligible balance does not cover their pending demand, per document kind."""
    demand = (pending_demand(movements).groupBy(*POOL, "doc_kind")
              .agg(money_sum("amount").alias("demand")))
    avail = eligible_lots(lots).groupBy(*POOL).agg(money_sum("balance").alias("available"))
    out = join_null_safe(demand, avail, POOL, "left").withColumn(
        "available", F.coalesce(F.col("available"), _zero28()))
    out = out.where(F.col("demand") > F.col("available"))
    return out.select(*POOL, "doc_kind", "demand", "available",
                      F.when(F.col("doc_kind") == F.lit("TRANSFER"), F.lit("warning"))
                      .otherwise(F.lit("error")).alias("severity"))


def department_fund_position(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Lot totals and pending transfer and return demand per department and budget year.

    Both sides are unioned and aggregated once, so NULL keys group exactly and
    there is no join between the two.
    """
    keys = ["department_id", "budget_year"]
    zero = F.lit(None).cast("decimal(18,2)")
    l = lots.select(*keys, F.lit(1).alias("__lot"), "received", "transferred", "reserved", "balance",
                    zero.alias("__demand"))
    d = pending_demand(movements).select(*keys, F.lit(0).alias("__lot"), zero.alias("received"),
                                         zero.alias("transferred"), zero.alias("reserved"),
                                         zero.alias("balance"), F.col("amount").alias("__demand"))
    u = l.unionByName(d)
    return u.groupBy(*keys).agg(
        F.sum("__lot").cast("long").alias("lots"),
        F.coalesce(money_sum("received"), _zero28()).alias("received"),
        F.coalesce(money_sum("transferred"), _zero28()).alias("transferred"),
        F.coalesce(money_sum("reserved"), _zero28()).alias("reserved"),
        F.coalesce(money_sum("balance"), _zero28()).alias("balance"),
        F.coalesce(money_sum("__demand"), _zero28()).alias("pending_demand"))


# --- transfers -------------------------------------------------------------

def transfer_demands(movements: DataFrame) -> DataFrame:
    m = once_per_movement(of_kind(movements, "TRANSFER"))
    return m.where((F.col("status") == F.lit(settings.SAVED)) & (F.col("amount") > 0))


def transfer_drawdown(lots: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Pending transfers drawn from their pool's lots in id order; the last lot takes the excess.

    Returns (updated lots, demands of pools without an eligible lot).
    """
    demands = transfer_demands(movements)
    totals = demands.groupBy(*POOL).agg(F.sum("amount").cast("decimal(28,2)").alias("demand"))
    el = eligible_lots(lots).select(
        *POOL, F.col("id").alias("lot_id"), "allocated", "transferred",
        F.greatest(z("allocated") - z("transferred"), F.lit(0).cast("decimal(18,2)")).alias("capacity"))
    filled = fill_lots(el, totals, POOL, "capacity", last_takes_rest=True)
    out = filled.select(
        "lot_id", "taken",
        money(z("transferred") + F.col("taken")).alias("transferred_new"),
        money(z("allocated") - z("transferred") - F.col("taken")).alias("balance_new"))
    return out, pool_demand_without_lots(demands, el.select(*POOL), POOL)


# --- returns ---------------------------------------------------------------

def return_lines(movements: DataFrame) -> DataFrame:
    m = once_per_movement(of_kind(movements, "RETURN"))
    return m.where(F.col("amount") > 0)


def cut_basis(lots: DataFrame) -> DataFrame:
    """What ``cut_returns`` reads of the lots. It does so several times, so lots that come from joins are written once."""
    checkpoint_root(lots.sparkSession)
    return lots.select("id", *POOL, "lot_type", "balance", "refunded").checkpoint()


def cut_totals(cuts: DataFrame) -> DataFrame:
    """What all returns together cut from each lot."""
    return cuts.groupBy("lot_id").agg(F.sum("amount").cast("decimal(18,2)").alias("cut_total"))


def cut_returns(lots: DataFrame, returns: DataFrame) -> dict[str, DataFrame]:
    """Admit returns against their pool and cut the pool's lots in id order.

    ``lots`` are the current lot values (``id``, pool, ``lot_type``, ``balance``,
    ``refunded``); ``returns`` are return lines with an amount > 0.
    Returns a dict with ``admitted``, ``rejected``, ``cuts`` (lineage) and
    ``lots`` (per lot cut totals and new values).
    """
    el = eligible_lots(lots)
    avail = el.groupBy(*POOL).agg(F.sum(z("balance")).cast("decimal(28,2)").alias("available"))
    dem = returns.select(*POOL, "movement_id", "doc_id", "amount")
    # Admission and cuts feed several outputs (lots, lineage, pools, findings);
    # both are written once to the checkpoint folder instead of being recomputed.
    checkpoint_root(lots.sparkSession)
    admitted_ids = admit_in_order(dem.select(*POOL, "movement_id", "amount"), avail, POOL).checkpoint(eager=True)
    admitted = dem.join(admitted_ids, "movement_id", "left_semi")
    rejected = dem.join(admitted_ids, "movement_id", "left_anti")
    caps = el.select(*POOL, F.col("id").alias("lot_id"),
                     F.greatest(z("balance"), F.lit(0).cast("decimal(18,2)")).alias("capacity"))
    cuts = overlap_cuts(admitted.select(*POOL, "movement_id", "amount"), caps, POOL)
    cuts = cuts.join(admitted.select("movement_id", "doc_id"), "movement_id").checkpoint(eager=True)
    lot_new = cut_totals(cuts).join(lots.select(F.col("id").alias("lot_id"), "balance", "refunded"), "lot_id").select(
        "lot_id", "cut_total",
        money(z("balance") - F.col("cut_total")).alias("balance_new"),
        money(z("refunded") + F.col("cut_total")).alias("refunded_new"))
    return {"admitted": admitted, "rejected": rejected, "cuts": cuts, "lots": lot_new}


def return_drawdown(lots: DataFrame, movements: DataFrame) -> dict[str, DataFrame]:
    return cut_returns(lots, return_lines(movements))


def return_pools(admitted: DataFrame, cuts: DataFrame, returns: DataFrame) -> DataFrame:
    """One new type-T lot per admitted return, holding the sum of its cuts."""
    took = cuts.groupBy("movement_id").agg(F.sum("amount").cast("decimal(18,2)").alias("amount"))
    return (returns.select("movement_id", *POOL).join(admitted.select("movement_id"), "movement_id", "left_semi")
            .join(took, "movement_id", "left")
            .select("movement_id", *POOL, F.lit("T").alias("lot_type"), F.lit(settings.SAVED).alias("status"),
                    F.coalesce(F.col("amount"), F.lit(0).cast("decimal(18,2)")).alias("amount")))


def edited_returns(movements: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(RETURN documents that have CUT lines, their CUT lines, their RETURN lines)."""
    cut_lines = once_per_movement(of_kind(movements, "CUT"))
    docs = cut_lines.select("doc_id").distinct()
    returns = once_per_movement(of_kind(movements, "RETURN")).join(docs, "doc_id", "left_semi")
    return docs, cut_lines, returns


def restore_cuts(lots: DataFrame, cut_lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lots with earlier cuts given back: balance + x, refunded - x. Returns (lots, restored ids)."""
    back = (cut_lines.where(F.col("lot_id").isNotNull())
            .groupBy(F.col("lot_id").alias("__lid")).agg(F.sum(z("amount")).alias("__back")))
    checkpoint_root(lots.sparkSession)
    restored = (lots.join(back, lots["id"] == back["__lid"], "left")
                .withColumn("balance", F.when(F.col("__lid").isNotNull(), money(z("balance") + F.col("__back")))
                            .otherwise(F.col("balance")))
                .withColumn("refunded", F.when(F.col("__lid").isNotNull(), money(z("refunded") - F.col("__back")))
                            .otherwise(F.col("refunded")))).checkpoint()
    touched = restored.where(F.col("__lid").isNotNull()).select(F.col("id").alias("lot_id"))
    return restored.drop("__lid", "__back"), touched


def recut_lots(restored: DataFrame, touched: DataFrame, cut: DataFrame) -> DataFrame:
    """New balances of all lots that got earlier cuts back, were cut now, or both."""
    ids = touched.unionByName(cut.select("lot_id")).distinct()
    return (restored.join(ids, restored["id"] == ids["lot_id"], "inner")
            .join(cut.select("lot_id", "cut_total"), "lot_id", "left")
            .select("lot_id",
                    money(z("balance") - z("cut_total")).alias("balance_new"),
                    money(z("refunded") + z("cut_total")).alias("refunded_new")))


def return_reapply(lots: DataFrame, movements: DataFrame) -> dict[str, DataFrame]:
    """Edited returns: restore their earlier cuts, then admit and cut again."""
    _, cut_lines, returns = edited_returns(movements)
    restored, touched = restore_cuts(lots.select("id", *POOL, "lot_type", "balance", "refunded"), cut_lines)
    res = cut_returns(restored, returns.where(F.col("amount") > 0))
    return {**res, "lots": recut_lots(restored, touched, cut_totals(res["cuts"])), "restored": restored}


# --- movements applied to single lots --------------------------------------

def _existing(deltas: DataFrame, lots: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split per-lot deltas into (deltas joined to existing lots, lot ids that do not exist)."""
    ids = lots.select(F.col("id").alias("lot_id"))
    return (deltas.join(lots.withColumnRenamed("id", "lot_id"), "lot_id", "inner"),
            deltas.join(ids, "lot_id", "left_anti").select("lot_id"))


def lot_adjustments(lots: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posted adjustments: amount leaves lot_id and arrives at to_lot_id."""
    adj = posted(once_per_movement(of_kind(movements, "ADJUST")))
    legs = adj.select(F.explode(F.array(
        F.struct(F.col("lot_id").alias("lot_id"), (-F.col("amount")).alias("d")),
        F.struct(F.col("to_lot_id").alias("lot_id"), F.col("amount").alias("d")))).alias("x")).select("x.*")
    deltas = legs.where(F.col("lot_id").isNotNull()).groupBy("lot_id").agg(F.sum("d").alias("delta"))
    found, missing = _existing(deltas, lots)
    return (found.select("lot_id", money("delta").alias("delta"),
                         money(z("balance") + F.col("delta")).alias("balance_new")), missing)


def lot_reservations(lots: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posted purchase reservations lower the balance and raise the reserved amount."""
    res = posted(once_per_movement(of_kind(movements, "RESERVE"))).where(F.col("lot_id").isNotNull())
    totals = res.groupBy("lot_id").agg(F.sum("amount").alias("reserved_total"))
    found, missing = _existing(totals, lots)
    return (found.select("lot_id", money("reserved_total").alias("reserved_total"),
                         money(z("balance") - F.col("reserved_total")).alias("balance_new"),
                         money(z("reserved") + F.col("reserved_total")).alias("reserved_new")), missing)


def lot_payments(lots: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Posted payments release their reservation and lower the balance by the amount paid."""
    pay = posted(once_per_movement(of_kind(movements, "PAYMENT"))).where(F.col("lot_id").isNotNull())
    totals = pay.groupBy("lot_id").agg(F.sum("amount").alias("paid"), F.sum(z("released_amount")).alias("released"))
    found, missing = _existing(totals, lots)
    return (found.select("lot_id", money("paid").alias("paid"), money("released").alias("released"),
                         money(z("balance") + F.col("released") - F.col("paid")).alias("balance_new"),
                         money(z("reserved") - F.col("released")).alias("reserved_new")), missing)


def cancelled_movement_reversal(lots: DataFrame, movements: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cancelled reservations and payments added back to their lots.

    Returns (changed lots, cancellations that could not be applied with a reason).
    """
    m = once_per_movement(movements)
    refs = (of_kind(m, "CANCEL").where(F.col("ref_movement_id").isNotNull())
            .select(F.col("ref_movement_id").alias("movement_id")).distinct())
    target = m.select("movement_id", F.col("doc_kind").alias("kind"), "lot_id", "amount", "released_amount")
    found = refs.join(target, "movement_id", "left")
    ok = found.where(F.col("kind").isin("RESERVE", "PAYMENT") & F.col("lot_id").isNotNull())
    bal = F.when(F.col("kind") == "RESERVE", z("amount")).otherwise(z("amount") - z("released_amount"))
    resv = F.when(F.col("kind") == "RESERVE", -z("amount")).otherwise(z("released_amount"))
    per_lot = ok.groupBy("lot_id").agg(F.sum(bal).alias("__b"), F.sum(resv).alias("__r"))
    changed, missing_lots = _existing(per_lot, lots)
    out = changed.select("lot_id", money(z("balance") + F.col("__b")).alias("balance_new"),
                         money(z("reserved") + F.col("__r")).alias("reserved_new"))
    unapplied = (found.where(~(F.col("kind").isin("RESERVE", "PAYMENT") & F.col("lot_id").isNotNull())
                             | F.col("kind").isNull())
                 .select("movement_id", F.when(F.col("kind").isNull(), F.lit("not_found"))
                         .when(F.col("lot_id").isNull() & F.col("kind").isin("RESERVE", "PAYMENT"), F.lit("no_lot"))
                         .otherwise(F.lit("kind_not_reversible")).alias("reason")))
    unapplied = unapplied.unionByName(
        ok.join(missing_lots, "lot_id", "left_semi").select("movement_id", F.lit("lot_missing").alias("reason")))
    return out, unapplied


# --- net effect and replay --------------------------------------------------

def posted_lot_deltas(movements: DataFrame) -> DataFrame:
    """Signed balance changes of posted reservations, payments and adjustments, per line.

    RESERVE: -amount on lot_id. PAYMENT: released - amount on lot_id.
    ADJUST: -amount on lot_id and +amount on to_lot_id.
    """
    m = posted(once_per_movement(of_kind(movements, "RESERVE", "PAYMENT", "ADJUST")))
    return movement_deltas(m)


def movement_deltas(m: DataFrame) -> DataFrame:
    """Explode movement lines into (lot_id, delta, movement_id, created_on, doc_date) rows."""
    kind = F.col("doc_kind")
    first = (F.when(kind == "RESERVE", -F.col("amount"))
             .when(kind == "PAYMENT", z("released_amount") - F.col("amount"))
             .when(kind == "ADJUST", -F.col("amount")))
    parts = F.array(
        F.struct(F.col("lot_id").alias("lot_id"), first.cast("decimal(18,2)").alias("delta")),
        F.struct(F.when(kind == "ADJUST", F.col("to_lot_id")).alias("lot_id"),
                 F.when(kind == "ADJUST", F.col("amount")).cast("decimal(18,2)").alias("delta")))
    return (m.select("movement_id", "doc_date", "created_on", F.explode(parts).alias("x"))
            .select("movement_id", "doc_date", "created_on", "x.lot_id", "x.delta")
            .where(F.col("lot_id").isNotNull() & F.col("delta").isNotNull()))


def net_lot_deltas(movements: DataFrame) -> DataFrame:
    return posted_lot_deltas(movements).groupBy("lot_id").agg(F.sum("delta").cast("decimal(28,2)").alias("delta"))


def lot_balance_replay(lots: DataFrame, movements: DataFrame) -> DataFrame:
    """Replays posted movements over each lot in time order.

    Kinds replayed: reservations, payments, adjustments (both sides), return cuts
    (the amount a return took from a lot) and cancellations of reservations and
    payments. Per lot: opening balance, number of movements, net change, final
    balance, the lowest running balance reached and when the last movement was.
    The running balance is a skew-safe running sum, so a lot with very many
    movements does not land in one task.
    """
    m = once_per_movement(movements)
    base = movement_deltas(posted(of_kind(m, "RESERVE", "PAYMENT", "ADJUST")))
    cuts = (posted(of_kind(m, "CUT")).where(F.col("lot_id").isNotNull())
            .select("movement_id", "doc_date", "created_on", "lot_id", (-F.col("amount")).cast("decimal(18,2)").alias("delta")))
    cancels = of_kind(m, "CANCEL").where(F.col("status") == F.lit(settings.POSTED)).select(
        F.col("movement_id").alias("__cid"), F.col("ref_movement_id"), F.col("doc_date").alias("__cdate"),
        F.col("created_on").alias("__con"))
    reversed_ = (cancels.join(m.where(F.col("doc_kind").isin("RESERVE", "PAYMENT")),
                              cancels["ref_movement_id"] == m["movement_id"], "inner")
                 .select(F.col("__cid").alias("movement_id"), F.col("__cdate").alias("doc_date"),
                         F.col("__con").alias("created_on"), "lot_id",
                         F.when(F.col("doc_kind") == "RESERVE", z("amount"))
                         .otherwise(z("amount") - z("released_amount")).cast("decimal(18,2)").alias("delta"))
                 .where(F.col("lot_id").isNotNull()))
    events = base.unionByName(cuts).unionByName(reversed_)
    opening = lots.select(F.col("id").alias("lot_id"), F.col("balance").alias("opening_balance"))
    events = events.join(opening, "lot_id", "inner").withColumn(
        "__when", F.coalesce(F.col("doc_date"), F.col("created_on")))
    order = ["__when", "movement_id"]
    run = running_within_groups(equal_chunks(events, ["lot_id"], order), ["lot_id"], order, chunk=F.col("chunk"),
                                sums={"__run": F.col("delta").cast("decimal(28,2)")})
    run = run.withColumn("__bal", z("opening_balance") + F.col("__run"))
    per = run.groupBy("lot_id").agg(
        F.first("opening_balance").alias("opening_balance"),
        F.count(F.lit(1)).alias("movements"),
        F.sum("delta").cast("decimal(28,2)").alias("delta"),
        F.min("__bal").cast("decimal(28,2)").alias("lowest_balance"),
        F.max("__when").alias("last_movement_on"))
    return per.select("lot_id", "opening_balance", "movements", "delta",
                      (z("opening_balance") + F.col("delta")).cast("decimal(28,2)").alias("final_balance"),
                      "lowest_balance", "last_movement_on")
