"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

1. Every document becomes the set of its five-word shingles. Documents with equal
   sets are represented by the one with the least id from here on.
2. A set's signature holds ``CHUNKS * CHUNK_VALUES`` MinHash values of 14 bits,
   divided into chunks. Two signatures that differ in fewer than ``2 * CHUNKS``
   values have a chunk with one difference at most (pigeonhole). Each chunk is
   therefore indexed once for each value that may differ, with that value left out:
   all pairs under the threshold meet in a bucket.
3. Each member of a bucket is compared with the bucket's least id, its pivot. Links
   join documents into components.
4. Two members of a bucket share its pivot. So for each pivot whose members still
   lie in several components, the members outside its largest component are compared
   with all its members. Large sets of members are divided into blocks, and a block
   reports one link for each pair of components that it joins, never all pairs.
5. Every comparison uses the two full shingle sets.

A pair at a similarity of 0.85 fails to share a bucket with a probability of 5 in 10
million, one at 0.80 with 2 in 100,000; for more similar pairs it is far less.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.bloom import BloomFilter
from fiscalspark.llm.components import components
from fiscalspark.llm.storage import stored
from fiscalspark.llm.words import distinct, find_words, hash_windows, hash_words, keyed, mix, slices, texts_of

WIDTH = 5
#: Required similarity, unless the caller names another.
PERCENT = 85
CHUNKS = 8
CHUNK_VALUES = 5
#: Members and bytes of text of one block.
BLOCK_MEMBERS = 512
BLOCK_BYTES = 4_000_000


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text (``distinct``); fewer than five words make one shingle."""
    texts = texts_of(column)
    words = find_words(texts)
    hashes = hash_words(texts, words, fold_case=True)
    at, windows = hash_windows(hashes, words, WIDTH)
    keys = [keyed(words.text[at], windows)]
    counts = np.diff(words.first)
    for n in range(1, WIDTH):
        short = words.first[:-1][counts == n]
        total = np.full(len(short), n, np.uint64)
        for k in range(n):
            total = mix(total + hashes[short + k])
        keys.append(keyed(words.text[short], total))
    return distinct(np.concatenate(keys), len(texts))


def _sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seeds = mix(np.arange(1, CHUNKS * CHUNK_VALUES + 1, dtype=np.uint64))
    for batch in slices(batches, "text"):
        keys, first = _shingles(batch.column("text"))
        counts, full = np.diff(first), np.flatnonzero(np.diff(first))
        values = mix(keys & np.uint64(2**48 - 1))
        signature = np.zeros((len(counts), len(seeds)), np.uint16)
        digest = np.zeros((len(counts), 2), np.uint64)
        if len(full):
            for k, seed in enumerate(seeds):
                least = np.minimum.reduceat((values ^ seed) * np.uint64(0xD6E8FEB86659FD93), first[full])
                signature[full, k] = mix(least) & np.uint64(0x3FFF)
            for k in (0, 1):
                digest[full, k] = np.add.reduceat(mix(values + seeds[k]), first[full])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(counts, pa.int64()), pa.array([x.tobytes() for x in digest], pa.binary()),
             pa.ListArray.from_arrays(np.arange(len(counts) + 1) * (len(seeds) // 4), signature.view(np.int64).ravel())],
            ["id", "n_shingles", "digest", "signature"])


def _confirm(batches: Iterable[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs whose full shingle sets are similar enough."""
    for batch in slices(batches, "text_a"):
        for part in slices([batch], "text_b"):
            a, first_a = _shingles(part.column("text_a"))
            b, first_b = _shingles(part.column("text_b"))
            common = np.intersect1d(a, b, assume_unique=True)
            both = np.bincount((common >> np.uint64(48)).astype(np.int64), minlength=part.num_rows)
            union = np.diff(first_a) + np.diff(first_b) - both
            linked = pa.array((100 * both >= percent * union) & (both > 0))
            yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")], ["a", "b"]).filter(linked)


def _bucket_keys(signature: str) -> Column:
    """One key for each chunk and each of its values that is left out."""
    def value(k: int) -> Column:
        return F.shiftrightunsigned(F.get(signature, F.lit(k // 4)), 16 * (k % 4)).bitwiseAND(F.lit(0xFFFF))

    keys = []
    for chunk in range(CHUNKS):
        at = range(chunk * CHUNK_VALUES, (chunk + 1) * CHUNK_VALUES)
        keys += [F.xxhash64(F.lit(left_out), *[value(k) for k in at if k != left_out]) for left_out in at]
    return F.array(*keys)


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) that are links by their full texts."""
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    return pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b") \
        .mapInArrow(lambda batches: _confirm(batches, percent), pairs.schema)


def _compare(cell: pa.Table, percent: int) -> pa.Table:
    """Links of a block's open members with its other members, as many as join components."""
    cell = cell.combine_chunks()
    parts, counts = [], []
    for batch in slices(cell.to_batches(), "text"):
        keys, first = _shingles(batch.column("text"))
        parts.append(mix(keys & np.uint64(2**48 - 1)))
        counts.append(np.diff(first))
    counts = np.concatenate(counts)
    owner = np.repeat(np.arange(len(counts)), counts)
    _, shingle, times = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    shared = times[shingle] > 1
    column = np.cumsum(times > 1)[shingle[shared]] - 1
    rows = np.flatnonzero(cell.column("asks").to_numpy())
    others = np.flatnonzero(cell.column("answers").to_numpy())
    both = np.zeros((len(rows), len(others)), np.float32)
    for at in range(0, int(column.max(initial=-1)) + 1, 4096):
        some = (column >= at) & (column < at + 4096)
        holds = np.zeros((len(counts), 4096), np.float32)
        holds[owner[shared][some], column[some] - at] = 1
        both += holds[rows] @ holds[others].T
    union = counts[rows][:, None] + counts[others][None, :] - both
    names = cell.column("component").to_pylist()
    root = {c: c for c in names}

    def find(c):
        while root[c] != c:
            c = root[c]
        return c

    ids, found = cell.column("id").to_pylist(), []
    for r, o in np.argwhere(100 * both >= percent * union):
        a, b = rows[r], others[o]
        if (x := find(names[a])) != (y := find(names[b])):
            root[x] = y
            found.append((ids[a], ids[b]))
    kind = cell.schema.field("id").type
    return pa.table({"a": pa.array([a for a, _ in found], kind), "b": pa.array([b for _, b in found], kind)})


def _across(near: DataFrame, found: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each pivot's members."""
    members = near.select(F.col("a").alias("pivot"), F.col("b").alias("id")).join(found, "id", "left") \
        .withColumn("component", F.coalesce("component", "id"))
    per_component = members.groupBy("pivot", "component").agg(F.count("*").alias("n"))
    largest = per_component.groupBy("pivot").agg(
        F.max_by("component", F.struct("n", "component")).alias("largest"), F.count("*").alias("parts"))
    asked = members.join(largest.where("parts > 1").drop("parts"), "pivot") \
        .withColumn("open", F.col("component") != F.col("largest")).drop("largest").join(texts, "id")

    def blocks(which: Column) -> Column:
        size = F.sum(F.when(which, F.octet_length("text")).otherwise(0))
        return F.greatest(F.ceil(F.count(F.when(which, 1)) / BLOCK_MEMBERS), F.ceil(size / BLOCK_BYTES)).cast("int")

    grid = asked.groupBy("pivot").agg(blocks(F.col("open")).alias("rows"), blocks(F.lit(True)).alias("columns"))
    placed = asked.join(grid, "pivot").withColumn("row", F.pmod(F.xxhash64("id"), "rows").cast("int")) \
        .withColumn("column", F.pmod(F.xxhash64("id", F.lit(1)), "columns").cast("int"))
    own_row = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda c: F.struct(F.col("row").alias("i"), c.alias("j")))
    own_column = F.transform(F.sequence(F.lit(0), F.col("rows") - 1), lambda r: F.struct(r.alias("i"), F.col("column").alias("j")))
    cells = placed.withColumn("cell", F.explode(F.when(F.col("open"), F.array_union(own_row, own_column)).otherwise(own_column)))
    cells = cells.select("pivot", "cell", "id", "component", "text",
                         (F.col("open") & (F.col("row") == F.col("cell.i"))).alias("asks"),
                         (F.col("column") == F.col("cell.j")).alias("answers"))
    return cells.groupBy("pivot", "cell").applyInArrow(lambda cell: _compare(cell, percent), near.schema)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets share ``percent`` of their union or more;
    ``component_id`` is the least id that links lead to, and ``kept`` marks the
    document that has this id. Documents without words, null texts included, are
    linked with nothing. Repeated ids count as one document each time they occur,
    null ids are kept and never linked. Other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    signed = stored(source.mapInArrow(_sign, f"id {kind}, n_shingles long, digest binary, signature array<long>"), "signatures")

    sets = signed.where("n_shingles > 0 AND id IS NOT NULL")
    groups = sets.groupBy("digest").agg(F.min("id").alias("first_id"), F.first("signature").alias("signature"))
    entries = stored(groups.select("first_id", "signature", F.explode(_bucket_keys("signature")).alias("key"))
                     .select("key", F.col("first_id").alias("id")), "buckets")
    least = entries.groupBy("key").agg(F.min("id").alias("a"), F.count("*").alias("n")).where("n > 1").drop("n")
    near = stored(entries.join(least, "key").where("a != id").select("a", F.col("id").alias("b")).distinct(), "pairs")

    members = stored(near.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "members")
    some = source.where(BloomFilter(members.select(F.col("id").alias("key"))).matches(F.col("id")))  # spares most texts the shuffle
    texts = stored(some.join(members, "id", "left_semi").dropDuplicates(["id"]), "texts")
    links = stored(_confirmed(near, texts, percent), "links")
    found = stored(components(links), "components")

    more = stored(_across(near, found, texts, percent), "links")
    if not more.isEmpty():
        found = components(links.union(more))

    by_set = groups.select("digest", "first_id").join(
        found.withColumnRenamed("id", "first_id"), "first_id", "left").select(
        "digest", F.coalesce("component", "first_id").alias("component"))
    return signed.withColumn("digest", F.when((F.col("n_shingles") > 0) & F.col("id").isNotNull(), F.col("digest"))) \
        .join(by_set, "digest", "left").select(
            F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("id") == F.coalesce("component", "id"), F.lit(True)).alias("kept"))
