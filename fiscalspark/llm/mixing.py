"""Mix sources to target weights by drawing fixed-length blocks of words.

The words of each source form one stream, cut into blocks. Every source gets as many
slots in the output as its target holds blocks. The slots of all sources are dealt to
the output shards by one pseudorandom permutation, which gives each shard multinomial
source counts, conditioned on the sources' totals. A source's slots run through its
blocks in the order of another permutation, anew in every pass over the source, and
slots and blocks are joined by the block's index.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.llm.running import totals_before
from fiscalspark.llm.storage import stored

BLOCK_WORDS = 1024
SHARD_BLOCKS = 1024
MOST_REPEATS = 3
WEIGHTS = (1, 2, 3)
_ROUNDS = 12
_EXPLODED = 8192


def permuted(x: Column, n: Column, *seed: Column) -> Column:
    """The place of ``x`` in a pseudorandom permutation of 0 to ``n`` - 1.

    Each round pairs every number with another and swaps a pair or not, by a hash.
    """
    def swap(at: Column, k: Column) -> Column:
        other = F.pmod(F.pmod(F.xxhash64(k, *seed), n) - at, n)
        return F.when(F.xxhash64(F.greatest(at, other), k, *seed).bitwiseAND(F.lit(1)) == 1, other).otherwise(at)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), x, swap)


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """Per source: ``number``, ``source_size`` and ``target`` words. ``sizes`` has the columns ``source`` and ``size``.

    Sources in the order of their names, null last, take the weights in turn and share
    the size of all. No target exceeds ``most`` times its source; what that leaves
    over is shared by weight among the others. The windows run over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    sources = sources.withColumn("number", F.row_number().over(by_name)) \
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("number") - 1, F.lit(len(weights))))) \
        .withColumn("most", F.col("source_size") * most)
    full_first = Window.orderBy(F.col("most") / F.col("weight"), "number").rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(full_first), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full_first), F.lit(0))
    return sources.withColumn("level", left / weight_left) \
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything))) \
        .select("source", "number", "source_size", "target")


def block_slots(targets: DataFrame) -> DataFrame:
    """One row per output slot: ``shard`` and ``place``, the source's ``number``, the ``block`` and how many ``words`` of it."""
    plan = targets.where("source_size > 0").withColumn("wanted", F.round("target").cast("long")) \
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS)) \
        .withColumn("passes", F.floor(F.col("wanted") / F.col("source_size"))) \
        .withColumn("rest", F.col("wanted") % F.col("source_size")) \
        .withColumn("slots", F.col("passes") * F.col("blocks") + F.ceil(F.col("rest") / BLOCK_WORDS)) \
        .withColumn("before", F.sum("slots").over(Window.orderBy("number")) - F.col("slots")) \
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy())).where("slots > 0")
    runs = plan.withColumn("run", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("slots") - 1) / _EXPLODED)))) \
        .repartition("number", "run")
    drawn = runs.withColumn("draw", F.explode(F.sequence(
        F.col("run") * _EXPLODED, F.least(F.col("slots"), (F.col("run") + 1) * _EXPLODED) - 1)))
    at, in_pass, last = F.col("at"), F.col("in_pass"), F.col("blocks") - 1
    drawn = drawn.withColumn("at", F.pmod(F.col("draw"), F.col("blocks"))) \
        .withColumn("in_pass", F.floor(F.col("draw") / F.col("blocks"))) \
        .withColumn("block", F.when(at == last, last).otherwise(  # the last block is shorter, so it stays last
            permuted(at, F.greatest(last, F.lit(1)), F.col("number"), in_pass))) \
        .withColumn("words", F.when(in_pass < F.col("passes"), BLOCK_WORDS)
                    .otherwise(F.least(F.lit(BLOCK_WORDS), F.col("rest") - at * BLOCK_WORDS)).cast("long")) \
        .withColumn("out", permuted(F.col("before") + F.col("draw"), F.col("all_slots"), F.lit("slots")))
    return drawn.select(F.floor(F.col("out") / SHARD_BLOCKS).alias("shard"), (F.col("out") % SHARD_BLOCKS).alias("place"),
                        "number", "block", "words")


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                order_col: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The mix as (documents, pieces).

    Documents: id, ``size`` in words, ``source_size``, ``target`` of the source and
    ``taken``, the document's words in the mix with repeats. Pieces: ``shard``, ``place``,
    id, and ``start`` and ``length`` of the words that the document gives there.

    Null and empty texts have no words and are never taken. A null source is one of
    its own. Repeated rows count each time. Reruns give the same mix: a source's words
    follow each other by the values of ``order_col``, or else by the ids.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    order = [F.col(order_col).alias("order")] if order_col else []
    sizes = stored(docs.select(F.col(id_col).alias("doc"), F.col(source_col).cast("string").alias("source"), words.alias("size"), *order), "sizes")
    targets = stored(source_targets(sizes), "targets")
    known = targets.select(F.col("source").alias("__source"), "number", "source_size", "target")
    sized = sizes.join(known, F.col("source").eqNullSafe(F.col("__source"))).drop("source", "__source")
    placed = stored(totals_before(stored(sized, "sized"), "number", ["order" if order else "doc", "size"], F.col("size"), "begin"), "placed")

    end = F.col("begin") + F.col("size")
    touched = F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    parts = placed.where("size > 0").withColumn("block", F.explode(touched)).join(block_slots(targets), ["number", "block"])
    first = F.greatest("begin", F.col("block") * BLOCK_WORDS)
    length = F.least(end, F.col("block") * BLOCK_WORDS + F.col("words")) - first
    pieces = parts.select("shard", "place", "doc", "number", "begin", (first - F.col("begin")).alias("start"), length.alias("length")) \
        .where("length > 0")
    taken = pieces.groupBy("number", "begin").agg(F.sum("length").alias("taken"))
    documents = placed.withColumn("at", F.when(F.col("size") > 0, F.col("begin"))) \
        .join(taken.withColumnRenamed("begin", "at"), ["number", "at"], "left") \
        .select(F.col("doc").alias(id_col), "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
    return documents, pieces.select("shard", "place", F.col("doc").alias(id_col), "start", "length")
