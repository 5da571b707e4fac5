"""Quality rules as a ledger of failure bits.

Every rule is evaluated once for each document. The ledger keeps the measurements
and one bit for each rule that failed, so that a policy (a named set of rules) is a
bit mask: applying another policy, or counting what one rule costs, reads the
ledger and never the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.words import find_words, hash_windows, hash_words, keyed, slices, texts_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letter_words")

#: Rule name to failure condition over the measurements; a rule's place is its bit.
RULES: Mapping[str, str] = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "few_letters": "100 * n_letter_words < 70 * n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}

#: Versioned policies: the rules that reject a document.
POLICIES: Mapping[str, tuple[str, ...]] = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_SYMBOLS = np.zeros(256, bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(0xC3, 0xF5)]] = True
_REPEAT_WIDTH = 8


def _repeated_words(hashes: np.ndarray, words, texts: int) -> np.ndarray:
    """Words of each text that lie in an eight-word window found there twice or more."""
    at, windows = hash_windows(hashes, words, _REPEAT_WIDTH)
    keys = keyed(words.text[at], windows)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    at = at[order[np.r_[same, False] | np.r_[False, same]]] if len(keys) else at
    steps = np.bincount(at, minlength=len(hashes) + 1) - np.bincount(at + _REPEAT_WIDTH, minlength=len(hashes) + 1)
    return np.bincount(words.text[np.cumsum(steps)[:len(hashes)] > 0], minlength=texts)


def _lines(text: bytes) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines), len(lines) - len(set(lines))


def _measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        texts = texts_of(batch.column("text"))
        words, n = find_words(texts), len(texts)

        def inside(flags: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(flags)][texts.bounds])

        letters = np.r_[0, np.cumsum(_LETTERS[texts.data])]
        covered = np.zeros(len(texts.data) + 1, np.int8)
        covered[words.start] += 1
        covered[words.end] -= 1
        in_word = np.cumsum(covered[:-1], dtype=np.int8) > 0
        lines = np.array([_lines(texts[i]) for i in range(n)], np.int64).reshape(n, 2)
        found = {
            "n_words": np.diff(words.first),
            "word_chars": inside(in_word & ((texts.data & 0xC0) != 0x80)),
            "n_symbols": inside(_SYMBOLS[texts.data]),
            "n_dup_lines": lines[:, 1],
            "n_repeat_words": _repeated_words(hash_words(texts, words), words, n),
            "n_lines": lines[:, 0],
            "n_letter_words": np.bincount(words.text[letters[words.end] > letters[words.start]], minlength=n),
        }
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), *(pa.array(found[m], pa.int64()) for m in MEASURES)], ["id", *MEASURES])


def mask(rules: Iterable[str]) -> int:
    """The bits of the named rules."""
    return sum(1 << list(RULES).index(r) for r in rules)


def ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the measurements and ``failed_rules``, the bits of the rules it fails.

    Null and empty texts have no words and fail ``few_words`` alone. Repeated rows
    give repeated ledger rows; other columns of ``docs`` are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    measured = source.mapInArrow(_measure, f"id {kind}, " + ", ".join(f"{m} long" for m in MEASURES))
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.select(F.col("id").alias(id_col), *MEASURES, sum(bits[1:], bits[0]).cast("long").alias("failed_rules"))


def fails(policy: str | Iterable[str]) -> Column:
    """Whether a ledger row fails a rule of the policy (a name in ``POLICIES``, or rule names)."""
    rules = POLICIES[policy] if isinstance(policy, str) else policy
    return F.col("failed_rules").bitwiseAND(F.lit(mask(rules))) != 0


def ablation(entries: DataFrame, policy: str = "v1") -> DataFrame:
    """For each rule of a policy: documents that fail it, and those that it alone rejects.

    The ledger is first reduced to one count per combination of failure bits.
    """
    active = mask(POLICIES[policy])
    bits = F.col("failed_rules").bitwiseAND(F.lit(active)).alias("bits")
    counts = entries.groupBy(bits).agg(F.count("*").alias("n"))
    rules = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit"))
                                for r in POLICIES[policy]])).alias("r")
    return (counts.select("bits", "n", rules)
            .groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failed_alone")))


def quality_report(docs: DataFrame, policy: str = "v1") -> DataFrame:
    """The ledger with ``base_failed`` and ``kept``, the verdict of the policy."""
    return (ledger(docs).withColumn("base_failed", fails("base"))
            .withColumn("kept", ~F.col("base_failed") & ~fails(policy)))
