"""Token counts of whole texts by byte-pair merges over arrays.

The words of many texts are split and made distinct at once. Those that a process has
not met yet are cut into pre-tokens by the tokenizer's own rules. All new pre-tokens
stand end to end in one array of symbols, and in every round each of them merges its
pair of the lowest rank, wherever the pair occurs in it. What is left in the end are
its tokens. Only their number is kept.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.words import slices

LIMIT = 2048
#: Distinct words whose counts a process remembers, some 150 MB; with more it starts anew.
MOST_WORDS = 1_000_000
#: Pre-tokens of more symbols merge one pair at a time.
LONG = 20_000
_NONE = np.iinfo(np.int64).max


class PairMerger:
    """The merges of a tokenizer file: ``count`` tells how many symbols are left of each pre-token."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.size = len(vocab)
        keys = np.array([vocab[a] * self.size + vocab[b] for a, b in pairs], np.int64)
        self.ranks = np.argsort(keys)
        self.keys = keys[self.ranks]
        self.by_pair = dict(zip(self.keys.tolist(), self.ranks.tolist(), strict=True))
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        letters = [w for w in vocab if len(w) == 1]
        self.inner, self.last = (np.zeros(max(map(ord, letters)) + 1, np.int64) for _ in range(2))
        for w in letters:
            self.inner[ord(w)], self.last[ord(w)] = vocab[w], vocab[w + end]

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of symbols, ``_NONE`` for those that never merge."""
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], _NONE)

    def _count_long(self, ids: np.ndarray) -> int:
        """The same for one pre-token of many symbols, which would need a round over all of them for each of its ranks."""
        n, symbols, ranks = len(ids), ids.tolist(), [*self._rank(ids[:-1], ids[1:]).tolist(), _NONE]
        after, before, left = list(range(1, n + 1)), list(range(-1, n - 1)), n
        queue = [(rank, at) for at, rank in enumerate(ranks) if rank < _NONE]
        heapify(queue)
        while queue:
            rank, at = heappop(queue)
            if ranks[at] != rank:
                continue  # one of its symbols has merged with another one
            gone = after[at]
            symbols[at], after[at], ranks[gone], left = int(self.merged[rank]), after[gone], _NONE, left - 1
            if after[at] < n:
                before[after[at]] = at
            for first in (before[at], at):
                if first >= 0:
                    pair = symbols[first] * self.size + symbols[after[first]] if after[first] < n else -1
                    ranks[first] = self.by_pair.get(pair, _NONE)
                    if ranks[first] < _NONE:
                        heappush(queue, (ranks[first], first))
        return left

    def count(self, tokens: list[str]) -> np.ndarray:
        """Number of symbols left of each pre-token (none is empty)."""
        sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        letters = np.frombuffer("".join(tokens).encode("utf-32-le"), np.uint32)
        last = np.zeros(len(letters), bool)
        last[np.cumsum(sizes) - 1] = True
        long_ones: dict[int, int] = {}
        ids, owners, left = np.where(last, self.last[letters], self.inner[letters]), np.arange(len(tokens)), sizes.copy()
        ranks = np.where(last, _NONE, self._rank(ids, np.roll(ids, -1)))
        for k in np.flatnonzero(sizes > LONG):
            end = np.cumsum(sizes)[k]
            long_ones[k] = self._count_long(ids[end - sizes[k]:end])
            ranks[end - sizes[k]:end] = _NONE
        while len(ids):
            ends = np.flatnonzero(last) + 1
            sizes = np.diff(ends, prepend=0)
            left[owners] = sizes
            lowest = np.minimum.reduceat(ranks, ends - sizes)
            going = lowest < _NONE
            stay = np.repeat(going, sizes)  # pre-tokens without a pair to merge leave the arrays
            ids, ranks, last, owners = ids[stay], ranks[stay], last[stay], owners[going]
            at = np.flatnonzero(ranks == np.repeat(lowest[going], sizes[going]))
            order = np.arange(len(at))
            begins = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) != 1, order, 0))
            at = at[(order - begins) % 2 == 0]  # in a row of equal symbols every other pair merges
            ids[at], last[at] = self.merged[ranks[at]], last[at + 1]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, ranks, last = ids[stay], ranks[stay], last[stay]
            at = at - np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = np.where(last[changed], _NONE, self._rank(ids[changed], ids[np.minimum(changed + 1, len(ids) - 1)]))
        left[list(long_ones)] = list(long_ones.values())
        return left


class TokenCounter:
    """Token counts of words for a byte-pair tokenizer that drops white space, so that every word has its own tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        self.tokenizer = Tokenizer.from_file(path)
        if len(self._parts("a b")) != 2 or self._parts("b") != self._parts(" b"):
            raise ValueError(f"{path} keeps white space in its tokens")
        self.folds = self._parts(ascii_uppercase) == [ascii_lowercase]
        self.merger = PairMerger(config["model"])
        special = sorted((t["content"] for t in config["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.known: dict[str, int] = {}

    def _parts(self, text: str) -> list[str]:
        """The pre-tokens of a text without special tokens; a word of A-Z and a-z is one."""
        normalizer = self.tokenizer.normalizer
        return [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]

    def _learn(self, words: list[str]) -> None:
        plain = [w for w in words if self.folds and w.isascii() and w.isalpha()]
        parts, sizes, special = [w.lower() for w in plain], [1] * len(plain), [0] * len(plain)
        others = [w for w in words if not (self.folds and w.isascii() and w.isalpha())]
        for word in others:
            pieces = self.special.split(word)
            found = [p for piece in pieces if piece for p in self._parts(piece)]
            parts += found
            sizes.append(len(found))
            special.append(len(pieces) - 1)  # a special token counts as one
        if parts:
            coded = pa.array(parts).dictionary_encode()
            counts = self.merger.count(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
        sums = np.r_[0, np.cumsum(counts if parts else [])].astype(np.int64)[np.r_[0, np.cumsum(sizes)]]
        self.known.update(zip(plain + others, (np.diff(sums) + special).tolist(), strict=True))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of each text; null has none."""
        if len(self.known) > MOST_WORDS:
            self.known.clear()
        words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
        coded = words.flatten().dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        counts = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        sums = np.r_[0, np.cumsum(counts[coded.indices.to_numpy()])]
        return np.diff(sums[np.r_[0, np.cumsum(pc.list_value_length(words).to_numpy())]])


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """The counter of this process. A later task in the process finds the words that earlier ones met."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", limit: int = LIMIT) -> DataFrame:
    """Every row's id, ``n_bytes`` (UTF-8), ``n_tokens`` and whether these exceed ``limit`` (``over_limit``).

    ``tokenizer`` is the path of a byte-pair tokenizer file that drops white space. No
    tokens are added at the begin or end; special tokens that a text spells out count as one.
    Null texts count as empty and have none. Repeated rows are counted each time, null ids
    are kept, other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer)
        for batch in slices(batches, "text"):
            texts = batch.column("text")
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64()), pa.array(counter.count(texts))],
                ["id", "n_bytes", "n_tokens"])

    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
