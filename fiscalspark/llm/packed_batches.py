"""Training batches packed by best fit, with no document cut unless it is longer than a sequence.

Each partition packs its own documents in bounded groups. The pieces of a group are
placed from the longest to the shortest, each into the open sequence that it fills
most. A segment tree over the free room finds that sequence in a dozen steps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.tokens import word_tokenizer
from fiscalspark.llm.words import slices

LENGTH = 4096
END = 2
PAD = 0
#: Tokens that are packed together; more leave less padding, fewer need less memory.
GROUP_TOKENS = 4_000_000
#: Sequences that are written at once.
ROWS = 128


class _Rooms:
    """Open sequences by free room; the tree tells which ranges of room hold any."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(most + 1)]

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """The sequence with the least room of ``size`` or more, as (room, sequence)."""
        node = size + self.leaves
        while not self.count[node]:
            while node & 1:  # a right child: what is larger lies above
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.open[room].pop()


def best_fit(sizes: Iterable[int], length: int) -> list[list[int]]:
    """Indexes of ``sizes`` (1 to ``length`` each) by sequence."""
    sizes = list(sizes)
    rooms, packed = _Rooms(length), []
    for k in sorted(range(len(sizes)), key=lambda k: -sizes[k]):
        room, sequence = rooms.take(sizes[k]) or (length, len(packed))
        if sequence == len(packed):
            packed.append([])
        packed[sequence].append(k)
        rooms.put(room - sizes[k], sequence)
    return packed


def _sequences(tokens: np.ndarray, bounds: np.ndarray, docs: pa.Array, length: int, pad: int) -> Iterator[pa.RecordBatch]:
    """The packed sequences of a group; document i has the tokens between ``bounds[i]`` and ``bounds[i + 1]``."""
    counts = -(-np.diff(bounds) // length)
    doc = np.repeat(np.arange(len(docs)), counts)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(counts) - counts, counts)) * length
    size = np.minimum(length, np.diff(bounds)[doc] - start)
    packed = best_fit(size.tolist(), length)
    for at in range(0, len(packed), ROWS):
        some = packed[at:at + ROWS]
        pieces, members = np.fromiter(chain.from_iterable(some), np.int64), np.fromiter(map(len, some), np.int64)
        sizes, firsts = size[pieces], np.cumsum(members) - members
        ends = np.cumsum(sizes)
        before = ends - sizes  # tokens before each piece, in all and in its sequence
        within = before - np.repeat(before[firsts], members)
        position = np.arange(ends[-1]) - np.repeat(before, sizes)
        place = np.repeat(np.repeat(np.arange(len(some)), members) * length + within, sizes) + position
        ids, positions = np.full(len(some) * length, pad, "<i4"), np.zeros(len(some) * length, "<i4")
        ids[place] = tokens[np.repeat(bounds[doc[pieces]] + start[pieces], sizes) + position]
        positions[place] = position
        lists = np.r_[0, np.cumsum(members)].astype(np.int32)
        sums = np.zeros(len(pieces) + len(some), np.int32)  # each sequence's begins with 0
        sums[np.arange(len(pieces)) + np.repeat(np.arange(len(some)), members) + 1] = within + sizes
        yield pa.RecordBatch.from_arrays([
            *(pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * length), len(some), [None, pa.py_buffer(x)]).cast(pa.binary())
              for x in (ids, positions)),
            pa.ListArray.from_arrays(lists + np.arange(len(lists), dtype=np.int32), sums),
            pa.ListArray.from_arrays(lists, docs.take(pa.array(doc[pieces]))),
            pa.ListArray.from_arrays(lists, start[pieces])], ["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_starts"])


def packed_batches(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                   length: int = LENGTH, end: int = END, pad: int = PAD) -> DataFrame:
    """One row per sequence of ``length`` ids, ready to be stacked to a matrix.

    ``sequence_id`` is unique; ``input_ids`` (signed 32-bit, little-endian) ends with ``pad`` where there is
    room left; ``position_ids``, in the same form, restart at 0 with each piece, so that they stay below
    ``length``; ``cu_seqlens`` are the cumulative lengths of the pieces from 0; ``doc_ids`` and
    ``doc_starts`` tell for each piece its document and its first token there.

    Every document ends with the id ``end``, and null and empty texts have it alone.
    Longer documents are cut into full sequences and a rest. Repeated rows are packed
    each time; other columns are not read.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_tokenizer(tokenizer, end)
        tokens, bounds, ids = [], [np.zeros(1, np.int64)], []

        def group() -> Iterator[pa.RecordBatch]:
            yield from _sequences(np.concatenate(tokens), np.concatenate(bounds), pa.concat_arrays(ids), length, pad)
            tokens.clear()
            ids.clear()
            bounds[1:] = []

        for batch in slices(batches, "text"):
            found, ends = words.encode(batch.column("text"))
            tokens.append(found)
            bounds.append(ends[1:] + bounds[-1][-1])
            ids.append(batch.column("id"))
            if bounds[-1][-1] >= GROUP_TOKENS:
                yield from group()
        if ids:
            yield from group()

    kind = source.schema["id"].dataType.simpleString()
    packed = source.mapInArrow(run, "input_ids binary, position_ids binary, cu_seqlens array<int>, "
                                    f"doc_ids array<{kind}>, doc_starts array<long>")
    return packed.select(F.monotonically_increasing_id().alias("sequence_id"), "*")
