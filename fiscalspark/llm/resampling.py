"""Draw the documents whose words are most like those of a target corpus.

Words (or runs of them) are hashed to buckets. A bucket's gain is the logarithm of how much
more often the target has it than all documents do, and a document's weight is its mean gain.
Weight plus Gumbel noise makes the highest scores a draw without replacement in proportion
to the exponential of the weights. The noise follows from the document's id and a seed.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.llm.radix_sort import placed
from fiscalspark.llm.storage import stored
from fiscalspark.llm.words import slices, texts_of

LEAST_WORDS = 20
#: Distinct features whose buckets a process remembers.
MOST_FEATURES = 1_000_000

_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_FOLDED[[*range(48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 32


@dataclass(frozen=True)
class Features:
    """Runs of 1 to ``longest`` consecutive words, hashed to ``buckets`` buckets."""

    buckets: int = 10_000
    longest: int = 1


_known: dict[str, int] = {}


def _hashes(words: pa.Array) -> np.ndarray:
    """The checksum of each string; each distinct one is computed once."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.to_pylist()
    if len(_known) > MOST_FEATURES:
        _known.clear()
    _known.update((w, zlib.crc32(w.encode())) for w in distinct if w not in _known)
    return np.fromiter(map(_known.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]


def _bucketed(batches: Iterable[pa.RecordBatch], features: Features) -> Iterator[pa.RecordBatch]:
    """Number of words and bucket of every feature (unsigned 32-bit) of each text, beside the id."""
    for batch in slices(batches, "text"):
        texts = texts_of(batch.column("text"))
        folded = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(texts.bounds.astype(np.int64)), pa.py_buffer(_FOLDED[texts.data]))
        split = pc.ascii_split_whitespace(folded)
        words = split.flatten()
        text = np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
        real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # white space at the edges of a text splits off empty strings
        words, text = words.filter(pa.array(real)), text[real]
        found, owners, joined = [_hashes(words)], [text], words
        for n in range(2, features.longest + 1):
            joined = pc.binary_join_element_wise(joined[:-1], words[n - 1:], pa.scalar(" ", words.type)) if len(words) >= n else words[:0]
            inside = text[:len(joined)] == text[n - 1:][:len(joined)]
            found.append(_hashes(joined.filter(pa.array(inside))))
            owners.append(text[:len(joined)][inside])
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        buckets = (np.concatenate(found)[order] % features.buckets).astype("<u4")
        bounds = np.searchsorted(owner[order], np.arange(len(texts) + 1))
        rows = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(buckets)])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.bincount(text, minlength=len(texts))), rows], ["id", "n_words", "buckets"])


def bucketed(docs: DataFrame, id_col: str, text_col: str, features: Features) -> DataFrame:
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(lambda batches: _bucketed(batches, features), f"id {kind}, n_words long, buckets binary")


def bucket_counts(table: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs. Every task adds up its own rows first."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for value in batch.column("buckets"):
                total += np.bincount(np.frombuffer(value.as_buffer(), "<u4"), minlength=buckets)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    found = np.zeros(buckets, np.int64)
    for bucket, n in table.select("buckets").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        found[bucket] = n
    return found


def bucket_gains(all_counts: np.ndarray, target_counts: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's share in the target over its share in all documents, rounded down."""
    n = len(all_counts)
    everything, target = int(all_counts.sum()) + n, int(target_counts.sum()) + n
    return np.array([math.floor(1000 * math.log((t + 1) * everything / ((s + 1) * target)))
                     for s, t in zip(all_counts.tolist(), target_counts.tolist(), strict=True)], np.int64)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, features: Features = Features(), seed: int = 2024,
             id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text") -> DataFrame:
    """Every document's id, ``n_features``, ``weight``, ``score`` and ``rank`` (from 1; null if it is not drawn).

    ``percent`` of the documents with ``LEAST_WORDS`` words or more are drawn, those with the
    highest scores; of equal scores the smaller id comes first, a null id last. Words are runs of
    letters, digits and characters beyond ASCII, with A-Z taken as a-z. Null and empty
    texts have no features and weight 0. Repeated rows are documents of their own and draw
    the same noise; an empty target makes rare words count most. Other columns are not read.
    """
    table = stored(bucketed(docs, id_col, text_col, features), "features")
    aims = bucketed(target.select(F.lit(0).alias("id"), F.col(target_text_col).alias("text")), "id", "text", features)
    gains = bucket_gains(bucket_counts(table, features.buckets), bucket_counts(aims, features.buckets))

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("buckets")).to_numpy().astype(np.int64) // 4
            found = np.frombuffer(b"".join(batch.column("buckets").to_pylist()), "<u4")
            sums = np.r_[0, np.cumsum(gains[found])][np.r_[0, np.cumsum(sizes)]]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_words"), pa.array(sizes), pa.array(np.diff(sums) // np.maximum(sizes, 1))],
                ["id", "n_words", "n_features", "weight"])

    kind = table.schema["id"].dataType.simpleString()
    weighed = table.mapInArrow(weigh, f"id {kind}, n_words long, n_features long, weight long")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
    share = (F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    scored = stored(weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share)))), "scores")

    # Scores are whole thousandths, so they have some ten thousand values, whatever the number of documents.
    able = F.col("n_words") >= LEAST_WORDS
    counts = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    higher = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    counts = counts.select("score", higher.alias("higher"), F.sum("n").over(Window.partitionBy()).alias("all"))
    least, wanted = counts.where(F.col("higher") < F.floor(F.col("all") * percent / 100)) \
        .agg(F.min("score"), F.floor(F.max("all") * percent / 100)).first()
    likely = able & (F.col("score") >= F.lit(least)) if wanted else F.lit(False)
    ranked = placed(scored.where(likely), [-F.col("score"), F.col("id").isNull().cast("int"), F.coalesce("id", F.lit(0))])
    rank = F.when(F.col("place") < F.lit(wanted or 0), F.col("place") + 1).cast("long")
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    return ranked.select(*columns, rank.alias("rank")).union(scored.where(~likely).select(*columns, F.lit(None).cast("long")))
