"""A manifest of a table as a tree of hashes, with a proof for every row.

Every row is a leaf. The leaves of a group (such as a language) stand in order and form a
tree: eight consecutive nodes become their hash, level by level, until one is left. The
groups' last nodes form a tree in the same way, whose last node is the root. Whoever knows
the root can check a single row with its siblings on the way up.

Each level joins every node with its siblings by their computed places. The node in the
first place of a run then gives the run's hash to the next level. On the way back down,
each node hands its siblings and those above it to its children, so that a row meets its
whole way up in one join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.llm.storage import stored

SLOTS = 8
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_WAY = "array<struct<before: binary, after: binary>>"


def leaf(fields: Sequence[Column | str]) -> Column:
    """Hash of a row's values: each one's length in bytes, ``:`` and the value, or ``-`` for null."""
    def part(c: Column | str) -> Column:
        text = (F.col(c) if isinstance(c, str) else c).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def _hex(digests: Column | str) -> Column:
    """Digests as the text that is hashed; tables hold them as bytes, in half the room."""
    return F.lower(F.hex(digests))


def _hash(*digests: Column | str) -> Column:
    return F.unhex(F.sha2(F.concat(*map(_hex, digests)), 256))


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """The rows, stored, with their ``position`` from 0 in the given order, nulls first.

    The rows are dealt out by ranges and sorted there. The sizes of the ranges then give
    each one its first position, in a window over one row per range.
    """
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = stored(sorted_rows.select("*", F.spark_partition_id().alias("__part"), F.monotonically_increasing_id().alias("__within")), name)
    parts = placed.groupBy("__part").agg(F.count("*").alias("n"), F.min("__within").alias("__least"))
    earlier = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("__part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("__least")).alias("__shift"))
    return placed.join(F.broadcast(parts), "__part").withColumn("position", F.col("__within") + F.col("__shift")) \
        .drop("__part", "__within", "__shift")


def grow(nodes: DataFrame, slots: int = SLOTS) -> tuple[list[DataFrame], DataFrame]:
    """The levels of all trees, from the leaves up, and their last nodes (``tree``, ``level``, ``digest``).

    ``nodes``: ``tree``, ``place`` (from 0), ``size`` (of the tree) and ``digest``. A level has
    the trees with more than one node there, and for each node the hashes ``before`` and
    ``after`` it in its run.
    """
    levels: list[DataFrame] = []
    tops = nodes.where("size = 1").select("tree", F.lit(0).alias("level"), "digest")
    most = nodes.agg(F.max("size")).first()[0] or 0
    run = F.col("place") - F.col("place") % slots
    while most > 1:
        known = nodes.where("size > 1")
        asked = known.select("tree", "place", "size", F.explode(F.sequence(F.lit(0), F.lit(slots - 1))).alias("shift")) \
            .select("tree", "place", "size", (run + (F.col("place") + F.col("shift")) % slots).alias("sibling")).where("sibling < size")
        siblings = asked.join(known.select("tree", F.col("place").alias("sibling"), "digest"), ["tree", "sibling"])

        def together(which: str) -> Column:
            members = F.array_sort(F.collect_list(F.when(F.expr(which), F.struct("sibling", "digest"))))
            return F.unhex(F.concat_ws("", F.transform(members, lambda m: F.hex(m["digest"]))))

        level = stored(siblings.groupBy("tree", "place").agg(
            F.first("size").alias("size"), together("sibling < place").alias("before"),
            together("sibling = place").alias("digest"), together("sibling > place").alias("after")), "level")
        levels.append(level)
        nodes = level.where(F.col("place") % slots == 0).select(
            "tree", F.floor(F.col("place") / slots).alias("place"), F.ceil(F.col("size") / slots).alias("size"),
            _hash("digest", "after").alias("digest"))
        tops = tops.union(nodes.where("size = 1").select("tree", F.lit(len(levels)), "digest"))
        most = -(-most // slots)
    return levels, tops


def with_ways(leaves: DataFrame, levels: Sequence[DataFrame], tops: DataFrame, slots: int = SLOTS) -> DataFrame:
    """The leaves (``tree``, ``place``, ``size``) with their ``way``: the digests before and after them on every level.

    ``tops`` has each tree's own ``way`` beyond its last node; its other columns come along.
    """
    rest = [c for c in tops.columns if c not in ("tree", "level", "way")]

    def ended(level: int, place: int = 0) -> DataFrame:
        return tops.where(F.col("level") == level).select("tree", F.lit(place).cast("long").alias("up"), "way", *rest)

    def siblings(level: DataFrame) -> DataFrame:
        return level.select("tree", "place", F.struct("before", "after").alias("own"))

    up, way = F.floor(F.col("place") / slots), F.concat(F.array("own"), "way")
    above = ended(len(levels))
    for k in reversed(range(1, len(levels))):
        above = siblings(levels[k]).withColumn("up", up).join(above, ["tree", "up"]) \
            .select("tree", F.col("place").alias("up"), way.alias("way"), *rest).union(ended(k))
    if not levels:
        return leaves.join(above.drop("up"), "tree")
    known = leaves.join(siblings(levels[0]), ["tree", "place"], "left").withColumn("up", F.when(F.col("size") > 1, up).otherwise(-1))
    return known.join(above.union(ended(0, -1)), ["tree", "up"]).withColumn("way", F.when(F.col("own").isNull(), F.col("way")).otherwise(way)) \
        .drop("up", "own")


def manifest(docs: DataFrame, group_col: str = "lang", order_col: str = "doc_id", fields: Sequence[str] = FIELDS,
             claimed: Column | None = None) -> DataFrame:
    """Every row's ``order_col``, ``leaf``, ``subroot``, ``root``, ``proof_sha256``, ``folded_root`` and ``verified``.

    ``claimed`` is the leaf that someone presents for the row (by default its own). It is
    hashed with the row's siblings up to ``folded_root``, and ``verified`` tells if that is
    the root. ``proof_sha256`` is the hash of all these siblings.

    Any of the ``fields`` may be null or empty. A null group is one of its own and comes
    first; null ids come first in their group; rows with equal ids follow each other by
    their hash, and repeated rows are leaves of their own. Other columns are not read. An
    empty table has no root and gives no rows.
    """
    rows = stored(docs.select(F.col(order_col).alias("id"), F.col(group_col).alias("group"), F.unhex(leaf(fields)).alias("leaf"),
                              F.unhex(F.lit(None).cast("string") if claimed is None else claimed).alias("claimed")), "leaves")
    leaves = numbered(rows, ["group", "id", "leaf"], "ordered-leaves")
    groups = leaves.groupBy("group").agg(F.min("position").alias("first"), F.count("*").alias("size"))
    groups = stored(numbered(groups, ["first"], "groups").withColumnRenamed("position", "tree"), "trees")
    trees = groups.select(F.col("group").alias("__group"), "first", "size", "tree")
    leaves = stored(leaves.join(trees, F.col("group").eqNullSafe(F.col("__group"))).select(
        "id", "leaf", "claimed", "tree", "size", (F.col("position") - F.col("first")).alias("place")), "placed-leaves")

    levels, tops = grow(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")))
    tops = stored(tops, "subroots")
    subroots = tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(groups.count()).alias("size"), "digest")
    upper, root = grow(subroots)
    root = root.select("tree", "level", F.col("digest").alias("root"), F.array().cast(_WAY).alias("way"))
    beyond = with_ways(subroots, upper, root).select(F.col("place").alias("tree"), "root", "way")
    found = with_ways(leaves.drop("position"), levels, tops.withColumnRenamed("digest", "subroot").join(beyond, "tree"))

    folded = F.aggregate("way", _hex(F.coalesce("claimed", "leaf")),
                         lambda node, s: F.sha2(F.concat(_hex(s["before"]), node, _hex(s["after"])), 256))
    proof = F.sha2(F.concat_ws("", F.transform("way", lambda s: F.concat(_hex(s["before"]), _hex(s["after"])))), 256)
    return found.select(F.col("id").alias(order_col), *[_hex(c).alias(c) for c in ("leaf", "subroot", "root")],
                        proof.alias("proof_sha256"), folded.alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
