"""The stages of the corpus pipeline, on rows made up for the tests."""
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed, words=120):
    """Made-up words of six letters."""
    letters = np.random.default_rng(seed).integers(97, 123, (words, 6), np.uint8)
    return [w.tobytes().decode() for w in letters]


@pytest.fixture
def table(spark):
    return lambda rows: spark.createDataFrame([(i, t, "en", "a", len(t or "")) for i, t in rows], SCHEMA)


def test_one_copy_of_every_text_is_left(spark, table):
    a, b, c, d = (" ".join(prose(k)) for k in range(4))
    docs = table([(1, a), (1, a), (2, b), (None, b), (3, c), (3, d), (0, c), (None, "")])
    left = pipeline.drop_near_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(1, a), (2, b), (0, c), (3, d), (None, "")])
    left = pipeline.drop_repeated_passages(spark, left, "")
    assert Counter(r.text for r in left.collect()) == Counter([a, b, c, d])


def test_mix_takes_every_row_by_its_own_count(spark, table):
    rows = [(None, " ".join(prose(k))) for k in range(3)] + [(7, " ".join(prose(k, 50 + k))) for k in range(10, 20)] + [(8, "word")] * 2
    mixed = pipeline.mix_to_weights(spark, table(rows), "").collect()  # a single source is taken once
    assert Counter((r.doc_id, r.text) for r in mixed) == Counter(rows)


def test_repeated_passages_of_over_50_words_go(spark, table):
    own, passage, short = [" ".join(prose(k)) for k in range(4)], " ".join(prose(5, 51)), " ".join(prose(6, 50))
    docs = table([(0, f"{own[0]} {passage} {own[1]}"), (1, f"{passage} {own[2]}"), (2, f"{short} {own[3]}"), (3, short)])
    left = {r.doc_id: r.text for r in pipeline.drop_repeated_passages(spark, docs, "").collect()}
    assert len(passage) < 400 and left == {0: f"{own[0]}  {own[1]}", 1: f" {own[2]}", 2: f"{short} {own[3]}", 3: short}


def test_near_copies_from_80_percent_go(spark, table):
    words = prose(1, 104)
    edited = [w if k not in (30, 70) else "edited" for k, w in enumerate(words)]  # 90 of 110 five-word shingles in common
    less = [w if k not in (10, 50, 90) else "other" for k, w in enumerate(words[::-1])]  # 85 of 115
    docs = table(enumerate(map(" ".join, (words, edited, words[::-1], less))))
    assert {r.doc_id for r in pipeline.drop_near_copies(spark, docs, "").collect()} == {0, 2, 3}


def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, table):
    names = ["time", "times", "row_number", "row_hash", "row", "key", "number", "place", "kept_text"]
    rows = table([(k, " ".join(prose(k))) for k in range(4)] + [(None, None), (9, "")]).select("*", *[F.lit(n).alias(n) for n in names])
    for _, stage in pipeline.STAGES[:-1]:
        left = stage(spark, rows, "")
        assert left.dtypes == rows.dtypes
        found = left.where("doc_id < 4").collect()
        assert sorted(r.doc_id for r in found) == [0, 1, 2, 3] and all(r[n] == n for r in found for n in names)
        assert stage(spark, rows.limit(0), "").collect() == []
    assert pipeline.STAGES[-1][1](spark, rows.limit(0), "").collect() == []


def test_mix_puts_copies_apart_and_sources_side_by_side(spark):
    rows = [(k, " ".join(prose(k, 300)), "en", "large" if k < 300 else "small", 1) for k in range(330)]  # made-up texts
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = pipeline.mix_to_weights(spark, docs.repartition(3), "").coalesce(1).collect()
    again = pipeline.mix_to_weights(spark, docs.repartition(7), "").collect()
    assert Counter(mixed) == Counter(again)
    copies = Counter(r.doc_id for r in mixed)
    assert max(copies.values()) == 3 and all(a.doc_id != b.doc_id for a, b in zip(mixed, mixed[1:], strict=False))
    changes = sum(a.source != b.source for a, b in zip(mixed, mixed[1:], strict=False))
    assert changes > 20


def test_run_leads_from_documents_to_sequences(spark, tmp_path):
    words = "the of and to in is that for with as".split()  # made-up text that passes the quality rules
    texts = [" ".join(w if k % 3 else words[k % 10] for k, w in enumerate(prose(s, 150))) for s in range(5)]
    rows = [(k, t, "en", "a", len(t or "")) for k, t in enumerate([*texts, texts[0], "too short", None])]
    spark.createDataFrame(rows, SCHEMA).write.parquet(str(tmp_path / "documents.parquet"))
    packed = pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {0, 1, 2, 3, 4}
    assert sum(r.length for r in packed) == sum({r.doc_id: r.doc_tokens for r in packed}.values())
