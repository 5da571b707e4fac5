"""Language identification: averaged subword embeddings with a linear softmax.

A word's features are its byte n-grams of lengths 2 to 4 with marked ends, hashed
into a table of embeddings. A text is the mean of its features' embeddings; a linear
layer and a softmax give the languages' probabilities. Embeddings and layer are
trained together by stochastic gradient descent on a bounded sample.

On the part of the sample that is not trained on, a temperature is chosen for the
probabilities, and a threshold under which a prediction is not accepted.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.words import slices

BUCKETS = 2**16
DIMENSIONS = 16
#: Training texts for each language; one that has fewer gives all it has.
TEXTS_PER_LANGUAGE = 1500
#: Characters of all training texts together.
MOST_CHARACTERS = 20_000_000
#: Languages of a model, unless the caller names another number; its size grows with them.
MOST_LANGUAGES = 1000
#: Share of right answers that accepted predictions reach on the sample's untrained part.
PRECISION = 0.99
UNKNOWN = "und"
_MOST_WORDS = 300_000
_LETTER = re.compile(r"[^\W\d_]")
_TEMPERATURES = (0.05, 0.1, 0.2, 0.35, 0.5, 0.75, 1.0, 1.5, 2.0)


def _features(word: bytes) -> list[int]:
    w = b"<" + word.lower() + b">"
    return [zlib.crc32(w[k:k + n]) % BUCKETS for n in (2, 3, 4) for k in range(len(w) - n + 1)]


def _shares(words: Counter[bytes], known: dict[bytes, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of counted words and each one's share; ``known`` keeps the features of words seen before."""
    for word in words:
        if word not in known:
            known[word] = np.array(_features(word), np.int64)
    parts = [known[w] for w in words]
    found, place = np.unique(np.concatenate(parts), return_inverse=True)
    times = np.bincount(place, np.repeat(list(words.values()), [len(p) for p in parts]))
    return found, (times / times.sum()).astype(np.float32)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


@dataclass
class LanguageModel:
    """``scores``: each feature's embedding times the linear layer; ``bias``, ``temperature``, ``threshold``."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def score_words(self, words: list[bytes]) -> np.ndarray:
        """Sum of the scores of each word's features, and their number."""
        found = [_features(w) for w in words]
        sizes = np.array([len(f) for f in found])
        sums = np.add.reduceat(self.scores[np.concatenate(found).astype(np.int64)], np.r_[0, np.cumsum(sizes)[:-1]])
        return np.column_stack([sums, sizes])

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float]]:
        """Language and probability of each text; ``UNKNOWN`` and 0 for one without a letter."""
        rows, table = {}, np.zeros((0, len(self.languages) + 1))
        for text in texts:
            if not any(m[0].isalpha() for m in _LETTER.finditer(text or "")):  # ½ is no letter
                yield UNKNOWN, 0.0
                continue
            words = text.encode().split()
            if len(rows) > _MOST_WORDS:
                rows.clear()
            if new := [w for w in set(words) if w not in rows]:
                first = len(rows)
                if first + len(new) > len(table):
                    table = np.concatenate([table[:first], np.zeros((first + 2 * len(new), table.shape[1]))])
                table[first:first + len(new)] = self.score_words(new)
                rows.update(zip(new, range(first, first + len(new)), strict=True))
            total = table[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))].sum(0)
            p = _softmax((total[:-1] / total[-1] + self.bias) / self.temperature)
            yield self.languages[int(p.argmax())], float(p.max())


def train(texts: list[str], languages: list[str], epochs: int = 8, rate: float = 4.0, seed: int = 5) -> LanguageModel:
    """Fit a model to labelled texts; each text also trains once by a short run of its words."""
    names, rng = sorted(set(languages)), np.random.default_rng(seed)
    rows, labels, held = [], [], []
    known: dict[bytes, np.ndarray] = {}
    for k, (text, language) in enumerate(zip(texts, languages, strict=True)):
        words = text.encode().split()
        at = int(rng.integers(0, max(1, len(words) - 5)))
        for part in (words, words[at:at + int(rng.integers(1, 12))]):
            if part:
                rows.append(_shares(Counter(part), known))
                labels.append(names.index(language))
                held.append(k % 5 == 0)
    labels, held = np.array(labels, np.int64), np.array(held, bool)
    embeddings = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    layer = rng.normal(0, 0.1, (DIMENSIONS, len(names))).astype(np.float32)
    bias = np.zeros(len(names), np.float32)
    trained = np.flatnonzero(~held)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        rng.shuffle(trained)
        for batch in np.array_split(trained, max(1, len(trained) // 32)):
            sizes = [len(rows[i][0]) for i in batch]
            found, weight = (np.concatenate([rows[i][k] for i in batch]) for k in (0, 1))
            starts = np.r_[0, np.cumsum(sizes)[:-1]]
            mean = np.add.reduceat(embeddings[found] * weight[:, None], starts)
            error = _softmax(mean @ layer + bias)
            error[np.arange(len(batch)), labels[batch]] -= 1
            back = np.repeat(error @ layer.T, sizes, 0) * weight[:, None]
            layer -= step / len(batch) * mean.T @ error
            bias -= step / len(batch) * error.sum(0)
            np.subtract.at(embeddings, found, step * back)
    model = LanguageModel(names, embeddings @ layer, bias)
    _calibrate(model, [rows[i] for i in np.flatnonzero(held)], labels[held])
    return model


def _calibrate(model: LanguageModel, rows: list, labels: np.ndarray) -> None:
    """Choose the temperature of least loss, then the lowest threshold that keeps ``PRECISION``."""
    if not rows:
        return
    raw = np.array([weight @ model.scores[found] for found, weight in rows]) + model.bias
    at = np.arange(len(labels))
    model.temperature = min(_TEMPERATURES, key=lambda t: -np.log(_softmax(raw / t)[at, labels] + 1e-12).mean())
    p = _softmax(raw / model.temperature)
    order = np.argsort(-p.max(1))
    right = np.cumsum((p.argmax(1) == labels)[order]) / (at + 1)
    enough = np.flatnonzero(right >= PRECISION)
    model.threshold = float(p.max(1)[order][enough[-1]]) if len(enough) else 1.0


def _allowance(characters: list[float], most: float) -> float:
    """The characters that each language may give so that all together give ``most``; smaller ones give all they have."""
    left = most
    for k, size in enumerate(sorted(characters)):
        if size * (len(characters) - k) > left:
            return left / (len(characters) - k)
        left -= size
    return float("inf")


def sample(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key: str = "doc_id",
           most_languages: int = MOST_LANGUAGES) -> tuple[list[str], list[str]]:
    """At most about ``TEXTS_PER_LANGUAGE`` whole texts of each language, and ``MOST_CHARACTERS`` in all, chosen by hash.

    Only languages with many characters are thinned to keep to the latter. Of more than
    ``most_languages``, those with the most texts are taken.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    counts = usable.groupBy(lang_col).agg(F.count("*").alias("n"), F.sum(F.length(text_col)).alias("characters"))
    counts = counts.orderBy(F.desc("n"), lang_col).limit(most_languages).collect()
    shares = [min(1.0, TEXTS_PER_LANGUAGE / r["n"]) for r in counts]
    sizes = [r["characters"] * share for r, share in zip(counts, shares, strict=True)]
    most = _allowance(sizes, MOST_CHARACTERS)
    shares = labelled.sparkSession.createDataFrame(
        [(r[lang_col], share * min(1.0, most / size)) for r, share, size in zip(counts, shares, sizes, strict=True)],
        f"`{lang_col}` string, share double")
    place = F.pmod(F.xxhash64(F.col(key).cast("string"), F.lit("sample")), F.lit(1_000_000)) / 1_000_000
    rows = usable.join(F.broadcast(shares), lang_col).where(place < F.col("share")).select(key, text_col, lang_col).collect()
    rows.sort(key=lambda r: (str(r[0]), r[1]))
    return [r[1] for r in rows], [r[2] for r in rows]


def identify_languages(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``lang_pred``, ``score`` and ``accepted`` (score reaches the calibrated threshold) of every document.

    Only the whole text decides. Null texts and texts without a letter get ``und`` and
    0, as does everything if there is no model (no labelled rows). Repeated rows give
    repeated results.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(vars(model) if model else None)

    def texts_of(batches: Iterable[pa.RecordBatch], ids: list) -> Iterator[str | None]:
        for batch in slices(batches, "text"):
            ids.append(batch.column("id"))
            yield from batch.column("text").to_pylist()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids: list[pa.Array] = []
        model = LanguageModel(**shared.value) if shared.value else None
        texts = texts_of(batches, ids)
        found = model.predict(texts) if model else ((UNKNOWN, 0.0) for _ in texts)
        for first in found:
            now = ids.pop()
            names, sure = zip(first, *islice(found, len(now) - 1), strict=True)
            accepted = [s > 0 and s >= model.threshold for s in sure]
            yield pa.RecordBatch.from_arrays([now, pa.array(names, pa.string()), pa.array(sure), pa.array(accepted)],
                                             ["id", "lang_pred", "score", "accepted"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, lang_pred string, score double, accepted boolean").withColumnRenamed("id", id_col)


def fit(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", key: str = "doc_id",
        most_languages: int = MOST_LANGUAGES) -> LanguageModel | None:
    """A model of the languages in ``labelled`` (see ``sample``); none if no row has a language and a letter."""
    texts, languages = sample(labelled, text_col, lang_col, key, most_languages)
    return train(texts, languages) if texts else None
