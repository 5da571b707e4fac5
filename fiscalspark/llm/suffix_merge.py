"""Merge sorted runs of strings without comparing a known common prefix again.

A run is front-coded: each string is stored as the length of the prefix that it
shares with the one before, and the rest.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix; the first ``known`` bytes are equal."""
    end, step = min(len(a), len(b)), 8
    while known < end:
        if a[known:known + step] != b[known:known + step]:
            if step == 1:
                return known
            step = max(1, step // 8)
        else:
            known += step
            step *= 2
    return min(known, end)


def encode_run(strings: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, lengths of the rests, and the rests of sorted strings."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(strings, strings[1:], strict=False))][:len(strings)]
    rests = [s[n:] for s, n in zip(strings, shared, strict=True)]
    return np.array(shared, np.uint16).tobytes(), np.array([len(r) for r in rests], np.uint16).tobytes(), b"".join(rests)


def decode_run(shared: bytes, sizes: bytes, rests: bytes) -> Iterator[tuple[bytes, int]]:
    """The strings of a run, each with the length of the prefix shared with the one before."""
    last, at = b"", 0
    for n, size in zip(np.frombuffer(shared, np.uint16).tolist(), np.frombuffer(sizes, np.uint16).tolist(), strict=True):
        last = last[:n] + rests[at:at + size]
        at += size
        yield last, n


def merge_runs(runs: Iterable[Iterator[tuple[bytes, int]]]) -> Iterator[tuple[bytes, int, int]]:
    """All strings in order: (string, prefix shared with the one before, number of its run).

    A tree of losers keeps, for each run's next string, the prefix it shares with the
    last string given out. Of two strings, the one that shares more of it is smaller, and
    only equal prefixes need a comparison, which begins behind them.
    """
    runs = list(runs)
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    strings: list[bytes | None] = [None] * leaves
    shared = [0] * leaves

    def advance(run: int) -> None:
        strings[run], shared[run] = next(runs[run], (None, 0)) if run < len(runs) else (None, 0)

    def beats(a: int, b: int) -> bool:
        x, y = strings[a], strings[b]
        if x is None or y is None:
            return y is None
        if shared[a] != shared[b]:
            return shared[a] > shared[b]
        n = common_prefix(x, y, shared[a])
        first = x[n:n + 1] <= y[n:n + 1]
        shared[b if first else a] = n
        return first

    losers = [0] * leaves

    def build(node: int) -> int:
        if node >= leaves:
            advance(node - leaves)
            return node - leaves
        a, b = build(2 * node), build(2 * node + 1)
        best, losers[node] = (a, b) if beats(a, b) else (b, a)
        return best

    best = build(1)
    while strings[best] is not None:
        yield strings[best], shared[best], best
        advance(best)
        node = (best + leaves) // 2
        while node:
            if not beats(best, losers[node]):
                best, losers[node] = losers[node], best
            node //= 2
