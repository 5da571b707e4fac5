"""Token ids of many texts with a public tokenizer."""

from __future__ import annotations

import os
from collections import defaultdict
from functools import lru_cache
from itertools import chain, count, islice
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa

#: Distinct words whose ids a process remembers, some 200 MB; with more it starts anew.
MOST_WORDS = 1_000_000
_END = b" "


class WordTokenizer:
    """Ids of texts for a tokenizer that drops white space, so that every word has its own ids.

    Each distinct word is encoded once (in lower case, if the tokenizer ignores case) and
    its ids are looked up from then on. A special token that a text spells out has its own
    id, as in the library. Every text ends with the id ``end``.
    """

    def __init__(self, path: str, end: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the other cores have tasks of their own
        from tokenizers import Tokenizer

        self.tokenizer, self.end = Tokenizer.from_file(path), end
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        normalizer = self.tokenizer.normalizer
        self.folds = normalizer is not None and normalizer.normalize_str(ascii_uppercase) == ascii_lowercase
        self._forget()

    def _forget(self) -> None:
        """Keep the end of a text only, which is looked up like a word."""
        self.numbers: dict[bytes, int] = defaultdict(count().__next__)
        self.numbers[_END]
        self.ids, self.bounds = np.array([self.end], np.uint32), np.array([0, 1])

    def _learn(self, words: list[str]) -> None:
        found = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32, sizes.sum())])
        self.bounds = np.concatenate([self.bounds, self.bounds[-1] + np.cumsum(sizes)])

    def _words(self, text: bytes) -> list[bytes]:
        """Words in lower case, unless the text may spell out a special token, which only its exact letters do."""
        folded = text.lower() if self.folds else text
        return (text if any(t in folded for t in self.special) else folded).split()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row (null: the end alone), and the bounds of each text's ids."""
        if len(self.numbers) > MOST_WORDS:
            self._forget()
        words = [[*(self._words(text) if text else ()), _END] for text in texts.cast(pa.binary()).to_pylist()]
        counts, known = np.array([0, *map(len, words)]), len(self.numbers)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(words)), np.int64, counts.sum())
        if new := [w.decode() for w in islice(reversed(self.numbers), len(self.numbers) - known)]:
            self._learn(new[::-1])
        first, sizes = self.bounds[found], np.diff(self.bounds)[found]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        return self.ids[np.arange(ends[-1]) + np.repeat(first - ends[:-1], sizes)], ends[np.cumsum(counts)]


@lru_cache(maxsize=1)
def word_tokenizer(path: str, end: int) -> WordTokenizer:
    """The tokenizer of this process. A later task in the process finds the words that earlier ones met."""
    return WordTokenizer(path, end)
