"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.storage import stored


def _least_neighbour(directed: DataFrame) -> DataFrame:
    """Each node with the least of itself and its neighbours."""
    return directed.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def _contract(directed: DataFrame, keep) -> DataFrame:
    """Link the neighbours that ``keep`` selects, and the node itself, to the node's least neighbour."""
    least = _least_neighbour(directed)
    moved = directed.where(keep).join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    own = least.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return moved.union(own).where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``) for every id in ``links`` (columns ``a`` and ``b``); the component is its least id.

    Large-star and small-star steps alternate until every link points at the least
    id of its component. Both reduce to a minimum per node, so a node with very many
    links is pre-aggregated and its links are never gathered in one place. Each
    round is stored; the number of rounds grows with the logarithm of the longest chain.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
            edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        large = _contract(both, F.col("v") > F.col("u"))
        small = _contract(large.select(F.col("a").alias("u"), F.col("b").alias("v")), F.lit(True))
        edges = stored(small, "links")
        was, state = state, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == was:
            roots = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
