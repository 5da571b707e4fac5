"""I-Match fingerprints over several randomised lexicons.

A document is reduced to its distinct terms within a band of document frequency.
``SUBSETS`` random lexicons each keep a share of all terms, and a fingerprint holds
one hash of the sorted kept terms for each lexicon. An edit changes the hash of only
those lexicons that hold an edited term, so the share of equal hashes tells how much
two documents have in common.

A lexicon tells most when it keeps one or two terms of a document. Each one is
therefore nested: level k keeps one in 2**k of the terms, and a fingerprint holds
three levels around the one that suits the document's number of terms.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.words import distinct, find_words, hash_words, keyed, mix, powers, slices, texts_of

SUBSETS = 32
LEVELS = 3
#: Terms are counted in so many slots, so that the table has one size for any corpus; terms in one slot share a count.
SLOTS = 2**20
_PART = 2**14
#: Terms in a larger or smaller share of the documents are outside the band.
MOST_SHARE = 0.05
LEAST_SHARE = 1e-5
_SLOT_BITS = np.uint64(SLOTS - 1)


def _terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct lower-cased terms of each text as sorted hashes, and where each text's begin."""
    texts = texts_of(column)
    words = find_words(texts)
    return distinct(keyed(words.text, hash_words(texts, words, fold_case=True)), len(texts))


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents per slot, as one array of counts for each part of the slots."""
    counts = np.zeros(SLOTS, np.int64)
    for batch in slices(batches, "text"):
        counts += np.bincount((_terms(batch.column("text"))[0] & _SLOT_BITS).astype(np.int64), minlength=SLOTS)
    parts = counts.reshape(-1, _PART)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(len(parts)), pa.int32()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "counts"])


def _add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of the arrays of each part."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
            sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], ["part", "counts"])


def lexicon(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Which slots lie in the band, by the terms of all documents: ``SLOTS`` flags for any corpus."""
    text = docs.select(F.col(text_col).alias("text"))
    kind = "part int, counts binary"
    rows = text.mapInArrow(_count, kind).repartition(SLOTS // _PART, "part").mapInArrow(_add, kind).collect()
    counts = np.concatenate([np.frombuffer(r["counts"], np.int64) for r in sorted(rows, key=lambda r: r["part"])] or [np.zeros(SLOTS)])
    total = max(1, docs.count())
    return (counts <= max(1, MOST_SHARE * total)) & (counts >= LEAST_SHARE * total)


def fingerprint(column: pa.Array, band: np.ndarray) -> list[str]:
    """The fingerprint of each text. A text without a term in the band is taken by all its terms, one without terms is ``-``."""
    keys, first = _terms(column)
    text = (keys >> np.uint64(48)).astype(np.int64)
    kept = band[(keys & _SLOT_BITS).astype(np.int64)]
    kept |= (np.bincount(text[kept], minlength=len(column)) == 0)[text]
    terms, text = mix(keys[kept] & np.uint64(2**48 - 1)), text[kept]
    counts = np.bincount(text, minlength=len(column))
    base = np.maximum(np.frexp(np.maximum(counts, 1))[1] - 1, 0)
    need = (np.uint64(1) << base.astype(np.uint64)) - np.uint64(1)
    need = need[text]
    hashes = np.zeros((len(column), LEVELS, SUBSETS), np.uint64)
    weights = powers(0xD1342543DE82EF95, 4096)
    for k in range(SUBSETS):
        rank = mix(terms + np.uint64(k + 1))
        inside = np.flatnonzero((rank & need) == 0)
        for level in range(LEVELS):
            if level:
                inside = inside[(rank[inside] >> (base[text[inside]] + level - 1).astype(np.uint64)) & np.uint64(1) == 0]
            if len(inside):
                starts = np.flatnonzero(np.r_[True, text[inside][1:] != text[inside][:-1]])
                place = np.arange(len(inside)) - np.repeat(starts, np.diff(np.r_[starts, len(inside)]))
                hashes[text[inside][starts], level, k] = mix(np.add.reduceat(terms[inside] * weights[place % 4096], starts))
    short = np.where(hashes > 0, hashes % np.uint64(65535) + np.uint64(1), np.uint64(0)).astype(">u2")
    return [f"{b:02x}{s.tobytes().hex()}" if n else "-" for b, s, n in zip(base, short, counts, strict=True)]


def likeness(a: str, b: str) -> float:
    """Share of equal hashes among the lexicons that hold a term of either document, from 0 to 1."""
    if a == b:
        return 1.0
    if "-" in (a, b):
        return 0.0
    low = max(int(a[:2], 16), int(b[:2], 16))
    parts = []
    for x in (a, b):
        skip = low - int(x[:2], 16)
        parts.append(np.frombuffer(bytes.fromhex(x[2:]), ">u2")[min(skip, LEVELS) * SUBSETS:])
    n = min(map(len, parts))
    x, y = parts[0][:n], parts[1][:n]
    either = np.count_nonzero(x | y)
    return float(np.count_nonzero((x == y) & (x > 0)) / either) if either else 0.0


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` of every document (null texts count as empty); repeated rows give repeated results."""
    band = docs.sparkSession.sparkContext.broadcast(lexicon(docs, text_col))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(fingerprint(batch.column("text"), band.value), pa.string())], ["id", "fingerprint"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return source.mapInArrow(run, f"id {source.schema['id'].dataType.simpleString()}, fingerprint string") \
        .withColumnRenamed("id", id_col)


def edit_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How far fingerprints survive a heavy edit, for every document.

    The edited text has its last half replaced by as much of the next document's
    beginning, in order of ids; the first document follows the last. Returned are the
    id, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of the
    document's fingerprint to the edited text's and to the next document's.

    Ids are cut into ranges, and each range also gets the first document of the next,
    so that rows stream past their successor and no range is held in memory. Null
    ids come first; documents with equal ids follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    band = spark.sparkContext.broadcast(lexicon(docs, text_col))
    source = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ranges = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(source.where("id IS NOT NULL").approxQuantile("id", [k / ranges for k in range(1, ranges)], 0.2 / ranges)))

    @F.pandas_udf("int")
    def range_of(ids: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, ids.fillna(-np.inf), "right"))

    ranged = source.withColumn("range", range_of("id"))
    firsts = ranged.select("range", F.struct(F.col("id").isNotNull().alias("known"), "id").alias("key")) \
        .groupBy("range").agg(F.min("key").alias("key")).orderBy("range").collect()
    links = spark.createDataFrame([(r["range"], r["key"]["id"], firsts[k - 1]["range"]) for k, r in enumerate(firsts)],
                                  "range int, first_id long, before int")
    own = F.struct(F.col("range"), F.lit(False).alias("extra"))
    extra = F.struct(F.col("before").alias("range"), F.lit(True).alias("extra"))
    is_first = F.col("id").eqNullSafe(F.col("first_id"))
    rows = ranged.join(F.broadcast(links), "range") \
        .withColumn("at", F.explode(F.when(is_first, F.array(own, extra)).otherwise(F.array(own)))) \
        .select("at.range", "at.extra", "id", "text") \
        .repartitionByRange(ranges, "range").sortWithinPartitions("range", "extra", "id", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None  # the last document so far, with its fingerprint
        for batch in slices(batches, "text"):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            prints = fingerprint(batch.column("text"), band.value)
            now = list(zip(batch.column("range").to_pylist(), batch.column("extra").to_pylist(),
                           batch.column("id").to_pylist(), texts, prints, strict=True))
            pairs = [(a, b) for a, b in zip(([held] if held else []) + now, now if held else now[1:], strict=False)
                     if a[0] == b[0] and not a[1]]
            held = now[-1] if now else held
            edited = [a[3][:len(a[3]) - len(a[3]) // 2] + b[3][:len(a[3]) // 2] for a, b in pairs]
            marks = fingerprint(pa.array(edited, pa.string()), band.value)
            yield pa.RecordBatch.from_pydict({
                "id": pa.array([a[2] for a, _ in pairs], pa.int64()),
                "n_chars": pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                "edited_sha256": pa.array([hashlib.sha256(e.encode()).hexdigest() for e in edited], pa.string()),
                "fingerprint": pa.array([a[4] for a, _ in pairs], pa.string()),
                "edited_fingerprint": pa.array(marks, pa.string()),
                "near_edited": pa.array([likeness(a[4], m) for (a, _), m in zip(pairs, marks, strict=True)], pa.float64()),
                "near_next": pa.array([likeness(a[4], b[4]) for a, b in pairs], pa.float64())})

    return rows.mapInArrow(run, "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                "near_edited double, near_next double").withColumnRenamed("id", id_col)
