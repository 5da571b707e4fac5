"""Remove passages that occur more than once anywhere in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts elsewhere. The
suffix array behind this holds only the suffixes that can matter:

1. Anchors are positions chosen by content: the least 16-byte hash among ``WINDOW``
   neighbouring positions. Equal strings of ``LENGTH`` bytes have the same anchor within
   their first ``WINDOW`` bytes, followed by ``CORE`` equal bytes at least. Anchors whose
   core occurs once in the corpus are dropped.
2. The others' suffixes, with the bytes before the anchor appended in reverse, are
   sorted in each task, exchanged as front-coded runs by ranges, and merged with a tree
   of losers that never compares a known common prefix again.
3. Suffixes that share a core stand together. In such a group, intervals of the sorted
   suffixes share a prefix, and intervals of those sorted by the bytes before the anchor do
   so backwards. Suffixes that meet in both, with ``LENGTH`` bytes in all, are repeated, and
   their longest shared prefixes tell how far.

No step gathers a group of equal strings: copies are counted once for each run. A group of
more different strings than a range holds is divided, and the range's bound stands in for
the neighbour beyond it. Its strings are compared by their hashes.

Short words put many of them in fewer than ``LENGTH`` bytes. On request, strings of more
than a given number of words go as well. They too have equal anchors, chosen among words,
and around anchors whose core is shared the hashes of all such strings are compared.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fiscalspark.llm.bloom import BloomFilter
from fiscalspark.llm.storage import stored
from fiscalspark.llm.suffix_merge import common_prefix, decode_run, encode_run, merge_runs
from fiscalspark.llm.words import BASE, BASE_INVERSE, BYTE_VALUES, Texts, find_words, hash_windows, hash_words, mix, powers, slices, texts_of

LENGTH = 400
WINDOW = 192
CORE = LENGTH - WINDOW + 1
_GRAM = 16
#: Low bits of a hash that make room for its place, so that the first one of equal hashes is the least.
_PLACE = np.uint64(2**28 - 1)
#: Bytes of sorted suffixes in a run, and about as many in a range of the exchange.
RUN_BYTES = 16_000_000
#: Strings sampled for each range to choose its bounds; the choice has no bearing on the result.
SAMPLE = 40


class _Hashes:
    """Hashes of any strings of a buffer, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(BYTE_VALUES[data] * powers(BASE, len(data)), out=self.sums[1:])
        self.back = powers(BASE_INVERSE, len(data) + 1)

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.back[start])


def _least_nearby(hashes: np.ndarray, window: int) -> np.ndarray:
    """Place of the least of each ``window`` neighbouring hashes, the first one if they are equal."""
    n = len(hashes)
    blocks = np.full((-(-n // window), window), np.iinfo(np.uint64).max, np.uint64)
    blocks.ravel()[:n] = (hashes & ~_PLACE) | (np.arange(n, dtype=np.uint64) & _PLACE)
    upto = np.minimum.accumulate(blocks, 1).ravel()
    onward = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    least, first = np.minimum(onward[:n - window + 1], upto[window - 1:n]), np.arange(n - window + 1, dtype=np.uint64)
    return (first + ((least - first) & _PLACE)).astype(np.int64)  # right in texts of any length


def _anchors(texts: Texts, hashes: _Hashes) -> np.ndarray:
    """Places in the buffer of all anchors."""
    n = len(texts.data) - _GRAM + 1
    if n < WINDOW:
        return np.zeros(0, np.int64)
    least = _least_nearby(hashes.of(slice(0, n), slice(_GRAM, None)), WINDOW)
    inside = np.zeros(len(least), bool)
    for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True):
        inside[a:max(a, b - LENGTH + 1)] = True
    places = least[inside]
    return places[np.r_[True, places[1:] != places[:-1]]] if len(places) else places


def _find_cores(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every anchor with its text's keys, its place there and the hash of its core."""
    for batch in slices(batches, "text"):
        texts = texts_of(batch.column("text"))
        hashes = _Hashes(texts.data)
        places = _anchors(texts, hashes)
        text = np.searchsorted(texts.bounds, places, "right") - 1
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(text)) for c in ("key", "key2")), pa.array((places - texts.bounds[text]).astype(np.int32)),
             pa.array(hashes.of(places, places + CORE).view(np.int64))], ["key", "key2", "at", "core"])


def _find_word_cores(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The same for strings of so many words: the anchor is one of their first ``words // 2`` words, its place counts words."""
    window = words // 2
    for batch in slices(batches, "text"):
        texts = texts_of(batch.column("text"))
        found = find_words(texts)
        at, cores = hash_windows(hash_words(texts, found), found, words - window + 1)
        if len(at) < window:
            continue
        together = at[window - 1:] - at[:len(at) - window + 1] == window - 1  # in one text
        chosen = np.unique(_least_nearby(cores, window)[together])
        text = found.text[at[chosen]]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(text)) for c in ("key", "key2")), pa.array((at[chosen] - found.first[text]).astype(np.int32)),
             pa.array(cores[chosen].view(np.int64))], ["key", "key2", "at", "core"])


def _word_strings(batches: Iterable[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Bytes and hash of every string of so many words that has one of the ``places`` among its first ``words // 2`` words."""
    for batch in slices(batches, "text"):
        texts = texts_of(batch.column("text"))
        found = find_words(texts)
        at, hashes = hash_windows(hash_words(texts, found), found, words)
        places = batch.column("places")
        first = np.repeat(found.first[:-1], pc.list_value_length(places).to_numpy())
        anchors = first + places.flatten().to_numpy()
        edges = np.zeros(len(found.start) + 1, np.int64)
        np.add.at(edges, np.maximum(anchors - words // 2 + 1, first), 1)
        np.add.at(edges, anchors + 1, -1)
        wanted = np.cumsum(edges)[at] > 0
        at, hashes = at[wanted], hashes[wanted]
        text = found.text[at]
        places = [(x - texts.bounds[text]).astype(np.int32) for x in (found.start[at], found.end[at + words - 1])]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c).take(pa.array(text)) for c in ("key", "key2", "copies")), *map(pa.array, places), pa.array(hashes.view(np.int64))],
            ["key", "key2", "copies", "start", "end", "hash"])


def _suffix(text: bytes, at: int) -> bytes:
    """What follows an anchor, filled up with a byte that no text has, then what precedes it, backwards."""
    return text[at:at + LENGTH].ljust(LENGTH, b"\xff") + text[max(0, at - WINDOW + 1):at][::-1]


def _identity(suffix: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(suffix, digest_size=8).digest(), "little", signed=True)


def _suffixes(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, int, int, int, bytes]]:
    """(key, key2, place, copies, suffix) of all candidate anchors."""
    for batch in slices(batches, "text"):
        for key, key2, text, copies, places in zip(*(batch.column(c).to_pylist() for c in ("key", "key2", "text", "copies", "places")), strict=True):
            text = text.encode()
            for at in places:
                yield key, key2, at, copies, _suffix(text, at)


def _window_hashes(before: bytes, after: bytes, least: int, most: int) -> tuple[int, np.ndarray]:
    """Hashes of the strings of ``LENGTH`` bytes that begin ``least`` to ``most`` bytes before an anchor, and the first distance."""
    least = max(least, LENGTH - len(after))
    starts = len(before) - np.arange(least, min(most, len(before)) + 1)
    if least > most or not len(starts):
        return least, np.zeros(0, np.int64)
    return least, _Hashes(np.frombuffer(before[::-1] + after, np.uint8)).of(starts, starts + LENGTH).view(np.int64)


def _shared(order: list[int], strings: list[bytes]) -> list[int]:
    """The prefix that each string shares with the next one; ``order`` sorts them."""
    return [common_prefix(strings[a], strings[b]) for a, b in zip(order, order[1:], strict=False)]


def _reaches(order: list[int], shared: list[int], place: list[int], others: list[bytes], longest: list[int]) -> list[int]:
    """For each suffix the longest prefix that it shares with one with which the ``others`` complete ``LENGTH`` equal bytes; -1 if none.

    ``order`` and ``shared`` belong to the strings whose prefixes count, ``place`` is each suffix's
    place in the order of the others, and ``longest`` the longest prefix that it shares there.
    Neighbours join from the longest shared prefix down, the smaller side into the larger. A
    suffix then finds its nearest ones on the larger side by place, however many share the prefix.
    """
    n, most = len(order), max(longest, default=0)
    found, group = [-1] * n, list(range(n))
    at_place = sorted(range(n), key=place.__getitem__)
    members = [[place[k]] for k in order]  # places of each side, in order, and those without a result yet
    waiting = [[place[k]] for k in order]

    def side(i: int) -> int:
        while group[i] != i:
            group[i] = i = group[group[i]]
        return i

    for i in sorted(range(n - 1), key=shared.__getitem__, reverse=True):
        need = LENGTH - shared[i]
        if need > most:
            break
        large, small = side(i), side(i + 1)
        if len(members[large]) < len(members[small]):
            large, small = small, large
        for p in members[small]:
            me = at_place[p]
            if longest[me] < need:
                continue
            at = bisect.bisect(members[large], p)
            if not any(common_prefix(others[me], others[at_place[q]]) >= need for q in members[large][max(at - 1, 0):at + 1]):
                continue
            found[me] = max(found[me], shared[i])
            begin = end = bisect.bisect(waiting[large], p)
            while begin and common_prefix(others[me], others[at_place[waiting[large][begin - 1]]]) >= need:
                begin -= 1
            while end < len(waiting[large]) and common_prefix(others[me], others[at_place[waiting[large][end]]]) >= need:
                end += 1
            for q in waiting[large][begin:end]:
                found[at_place[q]] = shared[i]
            del waiting[large][begin:end]
        for p in members[small]:
            bisect.insort(members[large], p)
        for p in waiting[small]:
            if found[at_place[p]] < 0:
                bisect.insort(waiting[large], p)
        group[small] = large
    return found


def _settle(group: list[tuple[bytes, int]], edges: list[bytes]) -> Iterator[tuple]:
    """(suffix, least, most, first, hashes) of suffixes that share a core, in order, each with its copies.

    ``least`` and ``most`` tell how many bytes before the anchor repeated strings are known
    to begin. ``edges`` are the range's bounds beyond which the group goes on, if it was
    divided. Then ``hashes`` are of all strings that some suffix there may share; none shares
    more with one here than the bound does.
    """
    after = [s[:LENGTH].rstrip(b"\xff") for s, _ in group]
    before = [s[LENGTH:] for s, _ in group]
    sides, size = [], range(len(group))
    for strings in (after, before):
        order = sorted(size, key=strings.__getitem__)
        shared, place = _shared(order, strings), [0] * len(group)
        for i, k in enumerate(order):
            place[k] = i
        longest = [max(shared[max(place[k] - 1, 0):place[k] + 1], default=0) for k in size]
        sides.append((order, shared, place, longest))
    (a_order, a_shared, a_place, a_longest), (b_order, b_shared, b_place, b_longest) = sides
    ahead = _reaches(a_order, a_shared, b_place, before, b_longest)
    back = _reaches(b_order, b_shared, a_place, after, a_longest)
    for k, (suffix, copies) in enumerate(group):
        least, most = (LENGTH - ahead[k], back[k]) if ahead[k] >= 0 else (LENGTH, -1)
        if copies > 1:
            least, most = LENGTH - len(after[k]), len(before[k])
        first, hashes = 0, ()
        if edges:
            reach = max([a_longest[k], *(common_prefix(suffix, e) for e in edges)])
            first, hashes = _window_hashes(before[k], after[k], LENGTH - reach, LENGTH)
        if least <= most or len(hashes):
            yield _identity(suffix), least, most, first, hashes


def _bounds(sample: list[bytes], ranges: int) -> list[bytes]:
    """Bounds of so many ranges. They fall between groups of a common core; only a group larger than a range is divided."""
    chosen = [sample[len(sample) * k // ranges] for k in range(1, ranges)] if sample else []
    cut = [b if a is not None and a[:CORE] == b[:CORE] else b[:CORE] for a, b in zip([None, *chosen], chosen, strict=False)]
    return sorted(set(cut))


def _merge(bounds: list[bytes], runs: pa.Table) -> pa.Table:
    """Merge one range and settle each group of suffixes with a common core."""
    part = runs.column("range")[0].as_py()
    columns = [runs.column(c).to_pylist() for c in ("shared", "sizes", "rests")]
    counts = [iter(np.frombuffer(c, np.int64).tolist()) for c in runs.column("copies").to_pylist()]
    rows: list[tuple] = []
    group: list[tuple[bytes, int]] = []
    edges: list[bytes] = []
    for suffix, shared, run in merge_runs(decode_run(*r) for r in zip(*columns, strict=True)):
        copies = next(counts[run])
        if group and suffix == group[-1][0]:
            group[-1] = suffix, group[-1][1] + copies
            continue
        if not group:
            edges += [b for b in bounds[max(part, 1) - 1:part] if len(b) > CORE and common_prefix(b, suffix) >= CORE]
        elif shared < CORE:
            rows += _settle(group, edges)
            group, edges = [], []
        group.append((suffix, copies))
    edges += [b for b in bounds[part:part + 1] if len(b) > CORE and common_prefix(group[-1][0], b) >= CORE]
    rows += _settle(group, edges)
    columns = list(zip(*rows, strict=True)) if rows else [[]] * 5
    kinds = [pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.list_(pa.int64())]
    return pa.table([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=["suffix", "least", "most", "first", "hashes"])


def _repeated_spans(texts: DataFrame) -> DataFrame:
    """Spans (``start``, ``end``) that repeated strings cover, for each text key. ``texts``: key, key2, text, copies, places."""
    total = texts.agg(F.sum(F.size("places")).alias("n")).first()["n"] or 0
    ranges = total * (LENGTH + WINDOW) // RUN_BYTES + 1
    every = max(1, total // (SAMPLE * ranges))

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for *_, suffix in _suffixes(batches):
            if _identity(suffix) % every == 0:
                yield pa.RecordBatch.from_arrays([pa.array([suffix], pa.binary())], ["suffix"])

    bounds = []
    if ranges > 1:
        bounds = _bounds(sorted(bytes(r["suffix"]) for r in texts.mapInArrow(sample, "suffix binary").distinct().collect()), ranges)

    def sort(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def run() -> pa.RecordBatch:
            strings = sorted(held)
            cuts = [0, *(bisect.bisect_left(strings, b) for b in bounds), len(strings)]
            rows = [(k, *encode_run(strings[a:b]), np.array([held[s] for s in strings[a:b]], np.int64).tobytes())
                    for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)) if a < b]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int32(), *[pa.binary()] * 4], strict=True)],
                ["range", "shared", "sizes", "rests", "copies"])

        held: dict[bytes, int] = {}
        for *_, copies, suffix in _suffixes(batches):
            held[suffix] = held.get(suffix, 0) + copies
            if len(held) * (LENGTH + WINDOW) > RUN_BYTES:
                yield run()
                held.clear()
        if held:
            yield run()

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(key, key2, at, _identity(suffix)) for key, key2, at, _, suffix in _suffixes([batch])]
            columns = zip(*rows, strict=True) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.int32(), pa.int64()], strict=True)],
                ["key", "key2", "at", "suffix"])

    runs = texts.mapInArrow(sort, "range int, shared binary, sizes binary, rests binary, copies binary")
    merged = stored(runs.groupBy("range").applyInArrow(
        lambda table: _merge(bounds, table), "suffix long, least int, most int, first int, hashes array<long>"), "suffixes")
    strings = merged.select("suffix", "first", F.posexplode("hashes").alias("k", "hash")) \
        .select("suffix", (F.col("first") + F.col("k")).alias("before"), F.xxhash64("hash", F.col("first") + F.col("k")).alias("hash"))
    twice = strings.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    partly = strings.join(twice, "hash").select("suffix", F.col("before").alias("least"), F.col("before").alias("most"))
    known = merged.where("least <= most").select("suffix", "least", "most")
    repeated = partly.union(known).groupBy("suffix").agg(F.min("least").alias("least"), F.max("most").alias("most"))
    return texts.mapInArrow(place, "key long, key2 long, at int, suffix long").join(repeated, "suffix").select(
        "key", "key2", (F.col("at") - F.col("most")).alias("start"), (F.col("at") - F.col("least") + LENGTH).alias("end"))


def _repeated_word_spans(texts: DataFrame, words: int) -> DataFrame:
    """The same for strings of so many words."""
    strings = stored(texts.mapInArrow(lambda batches: _word_strings(batches, words),
                                      "key long, key2 long, copies long, start int, end int, hash long"), "word-strings")
    twice = strings.groupBy("hash").agg(F.sum("copies").alias("n")).where("n > 1").select("hash")
    return strings.join(twice, "hash", "left_semi").select("key", "key2", "start", "end")


def _candidates(texts: DataFrame, find_cores: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Distinct texts with their ``copies`` and the ``places`` of their anchors whose core occurs more than once."""
    cores = stored(texts.mapInArrow(find_cores, "key long, key2 long, at int, core long"), "anchors")
    shared = cores.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
    places = cores.join(shared, "core", "left_semi").groupBy("key", "key2").agg(F.collect_set("at").alias("places"))
    places = stored(places, "places")
    likely = BloomFilter(places.select("key")).matches(F.col("key"))  # other texts need not be shuffled
    distinct = texts.where(likely).groupBy("key", "key2").agg(F.first("text").alias("text"), F.count("*").alias("copies"))
    return stored(distinct.join(places, ["key", "key2"]), "candidates")


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "text"):
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            text, kept, at, count = (text or "").encode(), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or []):
                if start > at or not count:
                    kept.append(text[at:start])
                    count += 1
                at = max(at, end)
            kept = b"".join([*kept, text[at:]])
            rows.append((len(text), len(text) - len(kept), count, hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")))
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True) if rows else [[]] * 5, kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("id"), *columns], ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", most_words: int | None = None) -> DataFrame:
    """Every document's id, ``n_bytes``, ``n_removed``, ``n_spans``, ``kept_sha256`` (of the remaining bytes) and ``kept_text``.

    With ``most_words`` (4 or more), strings of more words that occur elsewhere go too, whatever
    their length and the white space between the words.

    Null texts count as empty. A text of ``LENGTH`` bytes or more that occurs twice
    loses all its bytes, in every copy. Cuts fall between bytes; ``kept_text`` leaves out
    a character that a cut divides. Other columns are not read.
    """
    def keys(text: Column) -> list[Column]:
        return [F.xxhash64(text).alias("key"), F.xxhash64(F.lit("second"), text).alias("key2")]

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), *keys(F.col(text_col)))
    texts = source.drop("id")
    found = _repeated_spans(_candidates(texts.where(F.octet_length("text") >= LENGTH), _find_cores))
    if most_words is not None:
        words = most_words + 1
        some = _candidates(texts.where(F.octet_length("text") >= 2 * words - 1), lambda batches: _find_word_cores(batches, words))
        found = found.union(_repeated_word_spans(some, words))
    spans = stored(found.groupBy("key", "key2").agg(F.collect_set(F.struct("start", "end")).alias("spans")), "spans")
    touched = F.coalesce(BloomFilter(spans.select("key")).matches(F.col("key")), F.lit(False))
    cut = source.where(touched).join(spans, ["key", "key2"], "left").select("id", "text", "spans")
    whole = source.where(~touched).select("id", "text", F.lit(None).cast(cut.schema["spans"].dataType).alias("spans"))
    kind = source.schema["id"].dataType.simpleString()
    return cut.union(whole).mapInArrow(
        _cut, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string") \
        .withColumnRenamed("id", id_col)
