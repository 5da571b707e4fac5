"""Drawdown of pooled lots without a row-by-row loop.

A pool is the set of lots sharing department, cost centre, budget year and
category. Lots are used in id order, demands are met in movement-id order.

* ``fill_lots``: a pool's demand total poured into its lots in order, each up
  to its capacity; optionally the last lot absorbs any excess. Only running
  capacity sums are needed, computed with the skew-safe running sums.
* ``admit_in_order``: a demand is admitted only if what remains of the pool
  covers it; a rejected demand consumes nothing. Pools that cover all their demands
  take them at once. The others are settled in rounds, each of which halves what
  remains of every pool, however many demands it has (see ``_admission_round``).
* ``overlap_cuts``: admitted demands laid end to end meet lot capacities laid
  end to end; each positive overlap is a cut. Instead of comparing all
  (demand, lot) pairs of a pool, the range starts of both sides are merged and
  swept once in order, so the output is linear in lots plus demands.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fiscalspark.operators.joins import join_null_safe
from fiscalspark.operators.numbering import CHUNK_IDS, equal_chunks, id_chunk, running_within_groups
from fiscalspark.session import checkpoint_root

DEC = T.DecimalType(18, 2)


def _dec(c) -> F.Column:
    return (F.col(c) if isinstance(c, str) else c).cast("decimal(28,2)")


def with_ranges(df: DataFrame, pool: Sequence[str], order: str, size_col: str,
                lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Each row's range [lo, hi) along its pool's number line, in ``order``."""
    out = running_within_groups(df, pool, [order], chunk=id_chunk(order), sums={"__run": _dec(size_col)})
    return out.withColumn(hi, F.col("__run")).withColumn(lo, F.col("__run") - _dec(size_col)).drop("__run")


def fill_lots(lots: DataFrame, demand_totals: DataFrame, pool: Sequence[str], capacity_col: str,
              last_takes_rest: bool) -> DataFrame:
    """Per lot of a pool with demand: ``taken`` from the pool's ``demand`` in lot id order.

    ``lots`` carries ``lot_id`` and ``capacity_col`` (already >= 0);
    ``demand_totals`` carries the pool columns and ``demand``.
    """
    wanted = join_null_safe(lots, demand_totals, pool, "inner")
    last = wanted.groupBy(*pool).agg(F.max("lot_id").alias("__last_lot"))
    joined = join_null_safe(with_ranges(wanted, pool, "lot_id", capacity_col), last, pool, "inner")
    rest = F.greatest(_dec("demand") - F.col("lo"), F.lit(0).cast("decimal(28,2)"))
    taken = F.least(_dec(capacity_col), rest)
    if last_takes_rest:
        taken = F.when(F.col("lot_id") == F.col("__last_lot"), rest).otherwise(taken)
    return joined.withColumn("taken", taken.cast(DEC)).drop("__last_lot", "lo", "hi")


def _admit_one_by_one(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Admitted demands, each with what is ``left`` after it. They come sorted by pool and id, each pool from one chunk."""
    pool, left = None, None
    for batch in batches:
        kept = []
        *keys, movements, amounts, starts = (c.to_pylist() for c in batch.columns)
        for k, (*now, amount, start) in enumerate(zip(*keys, amounts, starts, strict=True)):
            if now != pool:
                pool, left = now, start
            if amount <= left:
                left -= amount
                kept.append((k, left))
        rows = batch.take(pa.array([k for k, _ in kept], pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns[:-2], pa.array([x for _, x in kept], batch.schema.types[-1])],
                                         [*batch.schema.names[:-2], "left"])


def _admission_round(rows: DataFrame, pool: Sequence[str]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Movement ids admitted together, demands admitted one by one with what is ``left`` after each, and demands still open.

    ``rows``: pool columns, ``chunk``, ``movement_id``, ``amount`` and ``left``, no amount above it.
    While at least half of ``left`` remains, demands of up to a half always fit, and a larger
    one brings the remainder below the half. So sums over the small demands find the first
    chunk of ids in which that happens. The small demands before it are admitted together,
    and that chunk alone is read demand by demand.
    """
    zero, chunk = F.lit(0).cast("decimal(28,2)"), [*pool, "chunk"]
    small = _dec("amount") * 2 <= F.col("left")
    within = F.sum(F.when(small, _dec("amount")).otherwise(zero)).over(Window.partitionBy(*chunk).orderBy("movement_id"))
    sums = rows.withColumn("within", within).groupBy(*chunk).agg(
        F.first("left").alias("left"), F.max("within").alias("total"),
        F.min(F.when(~small, F.col("within") + _dec("amount"))).alias("least"))
    before = Window.partitionBy(*pool).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("left") - F.coalesce(F.sum("total").over(before), zero)
    halved = ((F.col("start") - F.col("total")) * 2 < F.col("left")) | (F.coalesce("least", F.col("start") + 1) <= F.col("start"))
    sums = sums.withColumn("start", start.cast("decimal(28,2)")).select(
        *chunk, "start", F.min(F.when(halved, F.col("chunk"))).over(Window.partitionBy(*pool)).alias("opened"))
    marked = join_null_safe(rows, sums, chunk)
    together = marked.where(small & (F.col("opened").isNull() | (F.col("chunk") < F.col("opened")))).select("movement_id")
    opened = marked.where(F.col("chunk") == F.col("opened")).select(*pool, "movement_id", "amount", "start") \
        .repartition(*pool).sortWithinPartitions(*pool, "movement_id")
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in opened.schema.fields[:len(pool)]]
    admitted = opened.mapInArrow(_admit_one_by_one, ", ".join([*fields, "movement_id long", "left decimal(28,2)"]))
    return together, admitted, marked.where(F.col("chunk") > F.col("opened")).select(*chunk, "movement_id", "amount")


def admit_in_order(demands: DataFrame, pool_balance: DataFrame, pool: Sequence[str]) -> DataFrame:
    """Movement ids of admitted demands.

    ``demands``: pool columns, ``movement_id``, ``amount`` (> 0).
    ``pool_balance``: pool columns and ``available`` (the pool's summed balance).
    """
    checkpoint_root(demands.sparkSession)
    totals = demands.groupBy(*pool).agg(F.sum(_dec("amount")).alias("wanted"), F.count("*").alias("demands"))
    limits = join_null_safe(totals, pool_balance.select(*pool, "available"), pool, "left").select(
        *pool, "wanted", "demands", F.coalesce(_dec("available"), F.lit(0).cast("decimal(28,2)")).alias("left"))
    rows = join_null_safe(demands.select(*pool, "movement_id", "amount"), limits, pool)
    admitted = rows.where(F.col("wanted") <= F.col("left")).select("movement_id")
    # Only a pool with more demands than a chunk holds is divided, wherever its ids lie.
    chunk = F.when(F.col("demands") <= CHUNK_IDS, F.lit(0)).otherwise(F.floor(F.col("movement_id") / F.lit(CHUNK_IDS)))
    rest = rows.where((F.col("wanted") > F.col("left")) & (_dec("amount") <= F.col("left"))) \
        .select(*pool, chunk.alias("chunk"), "movement_id", "amount", "left").checkpoint()
    while True:
        first, last = rest.agg(F.min("chunk"), F.max("chunk")).first()
        if first is None:
            return admitted
        together, one_by_one, later = _admission_round(rest, pool)
        if first == last:  # no demand is open after the only chunk
            return admitted.union(together).union(one_by_one.select("movement_id"))
        one_by_one = one_by_one.checkpoint()
        admitted = admitted.union(together).union(one_by_one.select("movement_id"))
        left = one_by_one.groupBy(*pool).agg(F.min("left").alias("left"))
        rest = join_null_safe(later, left, pool).where(F.col("amount") <= F.col("left")).checkpoint()


def overlap_cuts(demands: DataFrame, lots: DataFrame, pool: Sequence[str]) -> DataFrame:
    """Cuts (movement_id, lot_id, amount) where admitted demands meet lot capacities.

    ``demands``: pool columns, ``movement_id``, ``amount`` (> 0), all admitted.
    ``lots``: pool columns, ``lot_id``, ``capacity`` (>= 0).

    Range starts of both sides are swept in order, lot before demand at equal
    positions. A (demand, lot) overlap [s, e) is found exactly once, at the row
    of its start s: no other start lies inside it, and when a lot and a demand
    both start at s the lot's row still sees the previous demand, which ends at
    s and gives an empty segment. So no aggregation is needed afterwards.
    """
    dr = with_ranges(demands, pool, "movement_id", "amount", "d_lo", "d_hi")
    wanted = join_null_safe(lots.where(F.col("capacity") > 0), demands.select(*pool).distinct(), pool, "left_semi")
    lr = with_ranges(wanted, pool, "lot_id", "capacity", "l_lo", "l_hi")
    events = (dr.select(*pool, F.col("d_lo").alias("pos"), F.lit(1).alias("__side"), "movement_id", "d_hi",
                        F.lit(None).cast("long").alias("lot_id"), F.lit(None).cast("decimal(28,2)").alias("l_hi"))
              .unionByName(lr.select(*pool, F.col("l_lo").alias("pos"), F.lit(0).alias("__side"),
                                     F.lit(None).cast("long").alias("movement_id"),
                                     F.lit(None).cast("decimal(28,2)").alias("d_hi"), "lot_id", "l_hi")))
    swept = running_within_groups(equal_chunks(events, pool, ["pos", "__side"]), pool, ["pos", "__side"], chunk=F.col("chunk"), fills={
        "cur_mid": F.col("movement_id"), "cur_dhi": F.col("d_hi"),
        "cur_lot": F.col("lot_id"), "cur_lhi": F.col("l_hi")})
    # Both sides are contiguous, so the segment from this position ends where the
    # current demand or the current lot ends, whichever comes first.
    seg = F.least(F.col("cur_dhi"), F.col("cur_lhi")) - F.col("pos")
    return (swept.where(F.col("cur_mid").isNotNull() & F.col("cur_lot").isNotNull())
            .withColumn("seg", seg).where(F.col("seg") > 0)
            .select(F.col("cur_mid").alias("movement_id"), F.col("cur_lot").alias("lot_id"),
                    F.col("seg").cast(DEC).alias("amount")))


def pool_demand_without_lots(demands: DataFrame, lots: DataFrame, pool: Sequence[str]) -> DataFrame:
    """Demands of pools that have no eligible lot (findings)."""
    has = lots.select(*pool).distinct()
    return join_null_safe(demands, has, pool, "left_anti")


__all__ = ["admit_in_order", "fill_lots", "overlap_cuts", "pool_demand_without_lots", "with_ranges"]
