"""Shards of nearly equal bytes by a k-d tree over document metadata.

The tree is split at weighted medians: a node's documents are ordered along the
dimension in which they spread widest, and cut where the bytes before the cut match
the shards on that side. So documents that are alike in source, language, length or
id come to lie in the same shard.

A median is found by two sums over the stored metadata, each of 65,536 steps at most:
first along the dimension, then by a hash within the step that holds the median. The
second makes it exact where many documents share one value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.llm.running import totals_before
from fiscalspark.llm.merkle import numbered
from fiscalspark.llm.storage import stored

STEPS = 65_536
DIMENSIONS = ("source", "lang", "length", "id")


@dataclass
class _Node:
    """Becomes ``shards`` shards from ``first`` on; ``left`` tells which documents go to the first of ``halves``."""

    first: int
    shards: int
    left: Column | None = None
    halves: tuple[_Node, ...] = ()

    def leaves(self) -> list[_Node]:
        return [x for half in self.halves for x in half.leaves()] if self.halves else [self]

    def place(self) -> Column:
        """The first shard of the leaf that a document falls to."""
        if not self.halves:
            return F.lit(self.first)
        return F.when(self.left, self.halves[0].place()).otherwise(self.halves[1].place())


def _ranked(rows: DataFrame, column: str) -> DataFrame:
    """The rows with each value of a text column replaced by its rank among the distinct ones; null comes first."""
    ranks = stored(numbered(rows.select(F.col(column).alias("value")).distinct(), ["value"], "values"), "ranks")
    return rows.join(ranks, F.col(column).eqNullSafe(F.col("value"))).withColumn(column, F.col("position").cast("double")).drop("value", "position")


def _metadata(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Size and checksum of each document, and its step along every dimension."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    strings = {c: F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string") for c in ("source", "lang")}
    raw = stored(docs.select(
        F.col(id_col).alias("doc"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        *[v.alias(c) for c, v in strings.items()], F.log2(F.octet_length(text) + F.lit(1.0)).alias("length"),
        F.coalesce(F.col(id_col).cast("double"), F.lit(0.0)).alias("id")), "sizes")
    raw = _ranked(_ranked(raw, "source"), "lang")
    ends = raw.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in DIMENSIONS for f in (F.min, F.max)]).first()

    def step(c: str) -> Column:
        low, high = ends[f"min_{c}"], ends[f"max_{c}"]
        if low is None or low == high:
            return F.lit(0)
        return F.least(F.lit(STEPS - 1), F.floor((F.col(c) - F.lit(low)) / F.lit(high - low) * STEPS))

    return raw.select("doc", "size", "text_crc32", *[step(c).cast("int").alias(c) for c in DIMENSIONS],
                      F.pmod(F.xxhash64("doc", "text_crc32"), F.lit(STEPS)).cast("int").alias("tie"))


def _cut(nodes: DataFrame, goals: Column, step: Column) -> dict[int, tuple[int, int, int]]:
    """For each node: the step in which the running bytes reach the goal, the bytes before it and in it."""
    sums = nodes.groupBy("node", step.alias("step")).agg(F.sum("size").alias("bytes"))
    order = Window.partitionBy("node").orderBy("step")
    reached = sums.withColumn("upto", F.sum("bytes").over(order)).where(F.col("upto") >= goals)
    rows = reached.groupBy("node").agg(F.min(F.struct("step", "upto", "bytes")).alias("r")).collect()
    return {r["node"]: (r["r"]["step"], r["r"]["upto"] - r["r"]["bytes"], r["r"]["bytes"]) for r in rows}


def _per_node(values: dict[int, object]) -> Column:
    column = F.lit(None).cast("long")
    for node, value in values.items():
        column = F.when(F.col("node") == node, value if isinstance(value, Column) else F.lit(value)).otherwise(column)
    return column


def _split(meta: DataFrame, root: _Node) -> None:
    """Halve all leaves that hold several shards, together."""
    nodes = {n.first: n for n in root.leaves() if n.shards > 1}
    placed = meta.withColumn("node", root.place()).where(F.col("node").isin(*nodes))
    spread = placed.groupBy("node").agg(F.sum("size").alias("bytes"), *[(F.max(c) - F.min(c)).alias(c) for c in DIMENSIONS])
    found = {r["node"]: r for r in spread.collect()}
    widest = {k: max(DIMENSIONS, key=lambda c: r[c]) for k, r in found.items()}
    goals = {k: r["bytes"] * (nodes[k].shards // 2) // nodes[k].shards for k, r in found.items()}
    placed = placed.withColumn("along", _per_node({k: F.col(c) for k, c in widest.items()}))
    coarse = _cut(placed, _per_node(goals), F.col("along"))
    rest = {k: goals[k] - before for k, (_, before, _) in coarse.items()}
    fine = _cut(placed.where(F.col("along") == _per_node({k: s for k, (s, _, _) in coarse.items()})), _per_node(rest), F.col("tie"))
    for k, n in nodes.items():
        half = n.shards // 2
        n.halves = _Node(n.first, half), _Node(n.first + half, n.shards - half)
        n.left = F.lit(False)
        if k in found:
            tie, before, size = fine[k]
            tie += rest[k] - before > size / 2  # the cut that is nearer
            value, step = F.col(widest[k]), coarse[k][0]
            n.left = (value < step) | ((value == step) & (F.col("tie") < tie))


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's id, ``size``, ``text_crc32``, ``shard`` and ``slot`` (its place in the shard, from 0).

    Give the number of shards, or the bytes that one should hold. ``size`` is the
    text's UTF-8 bytes and one more. Null texts count as empty; null ids and missing
    ``source`` or ``lang`` columns as one value. Rows that are equal in all this
    stay together. An empty table gives no rows.
    """
    meta = stored(_metadata(docs, id_col, text_col), "metadata")
    if shards is None:
        shards = max(1, round((meta.agg(F.sum("size")).first()[0] or 0) / target_bytes))
    root = _Node(0, shards)
    while any(n.shards > 1 for n in root.leaves()):
        _split(meta, root)
    placed = stored(meta.select("doc", "size", "text_crc32", root.place().alias("shard")), "shards")
    return totals_before(placed, "shard", ["doc", "text_crc32"], F.lit(1).cast("long"), "slot").select(
        F.col("doc").alias(id_col), "size", "text_crc32", "shard", "slot")
