"""Token counts, hash trees and importance resampling against brute-force versions, on made-up rows."""
import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fiscalspark.llm import token_counts
from fiscalspark.llm.merkle import FIELDS, leaf, manifest
from fiscalspark.llm.radix_sort import placed
from fiscalspark.llm.resampling import Features, bucketed, resample

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, place string, tree int, digest int"


@pytest.fixture(scope="module")
def table(docs):
    """The made-up documents with a length, and columns named like those used inside the operators."""
    return docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"),
                       F.lit("x").alias("place"), F.lit(1).alias("tree"), F.lit(2).alias("digest")).cache()


def test_empty_tables(spark, table):
    none = spark.createDataFrame([], SCHEMA)
    assert token_counts.count_tokens(none, TOKENIZER).collect() == manifest(none).collect() == resample(none, table).collect() == []
    assert len(resample(table, none).collect()) == table.count()


def test_token_counts_match_the_tokenizer(spark, table):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    odd = ["x<|endoftext|>y <|startoftext|><|ENDOFTEXT|>", "É́ ΣΑΣ. İ ß ŉ", "a　b c\x85d\x1ce", "it's I'LL 1½² 你好 🎉🎉", "aaaaaaa!!!!!!!", "\n a "]
    rows = [(r.doc_id, r.text) for r in table.collect()] + list(enumerate(odd, 100))
    found = token_counts.count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), TOKENIZER, limit=50).collect()
    want = [(i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in rows]
    assert Counter(map(tuple, found)) == Counter((*w, w[2] > 50) for w in want)


def test_long_words_merge_like_short_ones(monkeypatch):
    letters = np.random.default_rng(2).integers(97, 101, (40, 300), np.uint8)
    words = pa.array([w.tobytes().decode() for w in letters])
    counts = token_counts.TokenCounter(TOKENIZER).count(words)
    monkeypatch.setattr(token_counts, "LONG", 10)
    assert (token_counts.TokenCounter(TOKENIZER).count(words) == counts).all()


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row, text):
    values = [None if v is None else str(v) for v in (row.doc_id, row.source, row.lang, row.n_chars, text)]
    return sha(*("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def climb(nodes):
    """Last node of a tree, and for each leaf the nodes before and after it on every level."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, k in zip(ways, at, strict=True):
            run = nodes[k - k % 8:k - k % 8 + 8]
            way.append(("".join(run[:k % 8]), "".join(run[k % 8 + 1:])))
        nodes, at = [sha(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)], [k // 8 for k in at]
    return nodes[0], ways


@pytest.mark.parametrize("more", [0, 200])
def test_manifest_matches_brute_force(spark, table, more):
    extra = spark.range(100, 100 + more).select(F.col("id").alias("doc_id"), F.concat(F.lit("Text "), "id").alias("text"),
                                                F.when(F.col("id") % 9 == 0, F.concat(F.lit("l"), "id")).otherwise("en").alias("lang"))
    rows = table.unionByName(extra, allowMissingColumns=True)
    upper = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    claimed = leaf([upper if f == "text" else f for f in FIELDS])
    trees = defaultdict(list)
    for r in rows.collect():
        trees[r.lang].append((r.doc_id is not None, r.doc_id or 0, leaf_of(r, r.text), leaf_of(r, r.text and "".join(
            c.lower() if c.isascii() else c for c in r.text))))
    groups = sorted(trees, key=lambda g: (g is not None, (g or "").encode()))
    tops, ways = zip(*(climb([x[2] for x in sorted(trees[g])]) for g in groups), strict=True)
    root, above = climb(list(tops))
    want = []
    for g, top, own, rest in zip(groups, tops, ways, above, strict=True):
        for (known, key, digest, node), way in zip(sorted(trees[g]), own, strict=True):
            for before, after in way + rest:
                node = sha(before, node, after)
            want.append((key if known else None, digest, top, root, sha(*(x for pair in way + rest for x in pair)), node, node == root))
    found = manifest(rows, claimed=claimed).collect()
    assert Counter(map(tuple, found)) == Counter(want) and {w[-1] for w in want} == {True, False}


def test_places_follow_all_keys(spark):
    rows = spark.range(3000).selectExpr("id * 7919 % 1000 - 500 AS a", "id % 3 * 5000000000000 - id % 7 AS b", "id AS place_before")
    found = [(r.a, r.b) for r in placed(rows, [F.col("a"), F.col("b")]).orderBy("place").collect()]
    assert found == sorted((r.a, r.b) for r in rows.collect())
    equal = placed(rows, [F.lit(1)]).collect()
    assert sorted(r.place for r in equal) == list(range(3000))


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_draw_matches_brute_force(spark, table):
    rng = np.random.default_rng(5)
    more = [(int(k), " ".join(f"Word{w}," for w in rng.integers(0, 60, rng.integers(15, 60)))) for k in range(100, 400)]
    rows = [(r.doc_id, r.text) for r in table.collect()] + more
    target = ["word1 word2 word3 word4", None, "Word5"]
    n = 1000
    found = resample(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(t,) for t in target], "text string"),
                     percent=30, features=Features(buckets=n))

    def count(texts):
        return Counter(zlib.crc32(w.encode()) % n for t in texts for w in words_of(t))

    s, t = count(x for _, x in rows), count(target)
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + n) / ((s[b] + 1) * (t.total() + n)))) for b in range(n)]
    want = []
    for key, text in rows:
        gains = [gain[zlib.crc32(w.encode()) % n] for w in words_of(text)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(sha(f"2024:{'' if key is None else key}")[:8], 16)
        want.append([key, len(gains), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((w for w in want if w[1] >= 20), key=lambda w: (-w[3], w[0] is None, w[0] or 0))
    for rank, w in enumerate(able[:30 * len(able) // 100], 1):
        w[4] = rank
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, want))


def test_features_are_runs_of_words_within_a_text(spark):
    docs = spark.createDataFrame([(1, "A b-c"), (2, " d "), (3, None), (4, "é e")], "doc_id long, text string")
    found = {r.id: (r.n_words, Counter(np.frombuffer(r.buckets, "<u4").tolist())) for r in
             bucketed(docs, "doc_id", "text", Features(buckets=2**32, longest=3)).collect()}
    runs = {1: ["a", "b", "c", "a b", "b c", "a b c"], 2: ["d"], 3: [], 4: ["é", "e", "é e"]}
    assert found == {k: (sum(" " not in r for r in v), Counter(zlib.crc32(r.encode()) for r in v)) for k, v in runs.items()}
