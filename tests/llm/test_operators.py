"""Each operator against a brute-force version or an exact round trip, on made-up rows."""
import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from fiscalspark.llm import repeated_passages
from fiscalspark.llm.fingerprints import edit_report, fingerprints, likeness
from fiscalspark.llm.languages import fit, identify_languages, sample
from fiscalspark.llm.mixing import mix_sources
from fiscalspark.llm.near_duplicates import near_duplicates
from fiscalspark.llm.packed_batches import best_fit, packed_batches
from fiscalspark.llm.packing import pack, sequences
from fiscalspark.llm.quality_rules import ablation, ledger, quality_report
from fiscalspark.llm.repeated_passages import remove_repeats
from fiscalspark.llm.shards import shard_documents
from fiscalspark.llm.suffix_merge import decode_run, encode_run, merge_runs
from fiscalspark.llm.url_filter import FilterCascade, filter_urls, spam_host

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


@pytest.mark.parametrize("operator", [
    edit_report, fingerprints, quality_report, near_duplicates, remove_repeats,
    lambda d: identify_languages(d, fit(d)), lambda d: mix_sources(d)[0], lambda d: shard_documents(d, 4),
    lambda d: pack(d, TOKENIZER), lambda d: packed_batches(d, TOKENIZER)])
def test_empty_table_gives_no_rows(empty, operator):
    assert operator(empty).collect() == []


def keyed(rows):
    """Rows by id; repeated ids must agree."""
    found = {}
    for r in rows:
        assert found.setdefault(r.doc_id, r) == r or r.doc_id is None
    return found


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set())


def test_near_duplicates_match_brute_force(docs):
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    sets = {r.doc_id: shingles(r.text) for r in docs.collect() if r.doc_id is not None}
    least = {i: i for i in sets}
    for _ in sets:
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    least[a] = min(least[a], least[b])
    for r in found:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(sets[r.doc_id]), least[r.doc_id], least[r.doc_id] == r.doc_id)
        else:
            assert r.kept and r.component_id is None


@pytest.mark.parametrize("run_bytes", [16_000_000, 30_000])
def test_repeats_match_brute_force(docs, monkeypatch, run_bytes):
    """Also if the suffixes are dealt over many ranges, some of which divide a group."""
    monkeypatch.setattr(repeated_passages, "RUN_BYTES", run_bytes)
    texts = [(r.doc_id, (r.text or "").encode()) for r in docs.collect()]
    counts = Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    want = []
    for key, text in texts:
        gone = np.zeros(len(text) + 1, np.int64)
        for i in range(len(text) - 399):
            if counts[text[i:i + 400]] > 1:
                gone[i] += 1
                gone[i + 400] -= 1
        gone = np.cumsum(gone[:len(text)]) > 0
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        want.append((str(key), len(text), int(gone.sum()), int(np.sum(np.diff(np.r_[0, gone.astype(int)]) == 1)), hashlib.sha256(kept).hexdigest()))
    found = remove_repeats(docs).collect()
    assert sorted(want) == sorted((str(r.doc_id), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in found)


def test_repeated_words_match_brute_force(spark):
    rng = np.random.default_rng(3)
    pool = [f"w{k}" for k in rng.integers(0, 1000, 400)]  # made-up texts from stretches of one word list
    texts = [" ".join(w for a in rng.integers(0, 380, 7) for w in pool[a:a + int(rng.integers(1, 20))])[:399] for _ in range(60)]
    texts += [texts[0], "", "w1 w2"]
    words = [t.split() for t in texts]
    counts = Counter(tuple(w[i:i + 11]) for w in words for i in range(len(w) - 10))
    want = []
    for w in words:
        gone = {k for i in range(len(w) - 10) if counts[tuple(w[i:i + 11])] > 1 for k in range(i, i + 11)}
        want.append([x for k, x in enumerate(w) if k not in gone])
    assert want[1:60] != words[1:60]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.kept_text.split() for r in remove_repeats(docs, most_words=10).collect()}
    assert found == dict(enumerate(want))


def test_merge_of_runs_is_sorted_and_knows_common_prefixes():
    rng = np.random.default_rng(1)
    runs = [sorted(bytes(rng.integers(97, 99, rng.integers(1, 12), np.uint8)) for _ in range(n)) for n in (40, 1, 0, 25, 7)]
    merged = list(merge_runs(decode_run(*encode_run(r)) for r in runs))
    assert [s for s, _, _ in merged] == sorted(s for r in runs for s in r)
    for (a, _, _), (b, shared, _) in zip(merged, merged[1:], strict=False):
        assert shared == len(os.path.commonprefix([a, b]))


def test_pieces_restore_every_document(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = pack(docs, TOKENIZER, window=512).cache()
    rows = defaultdict(list)
    for r in pieces.collect():
        rows[r.sequence_id].append((r.offset, r.length))
    assert all(sum(n for _, n in rows[s]) == 512 for s in sorted(rows)[:-1])
    for parts in rows.values():
        parts.sort()
        assert [o for o, _ in parts] == [sum(n for _, n in parts[:k]) for k in range(len(parts))]
    assert all(len(r.ids) == 4 * sum(n for _, n in rows[r.sequence_id]) for r in sequences(pieces).collect())
    want = Counter(tuple(tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]) for r in docs.collect() if r.doc_id not in (3, None))
    found = defaultdict(list)
    for r in pieces.where("doc_id IS NOT NULL AND doc_id != 3").orderBy("doc_id", "start").collect():
        found[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
    assert Counter(map(tuple, found.values())) == want


@pytest.mark.parametrize("group", [4_000_000, 1000])
def test_batches_restore_every_document(docs, monkeypatch, group):
    from tokenizers import Tokenizer

    monkeypatch.setattr("fiscalspark.llm.packed_batches.GROUP_TOKENS", group)
    tokenizer, found = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    rows = docs.select("text", F.monotonically_increasing_id().alias("doc_id")).cache()
    for r in packed_batches(rows, TOKENIZER, length=256).collect():
        ids, positions = np.frombuffer(r.input_ids, "<i4"), np.frombuffer(r.position_ids, "<i4")
        assert len(ids) == len(positions) == 256 and r.cu_seqlens[0] == 0 and not ids[r.cu_seqlens[-1]:].any()
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.cu_seqlens[:-1], r.cu_seqlens[1:], strict=True):
            assert positions[a:b].tolist() == list(range(b - a))
            found[doc].append((start, ids[a:b].tolist()))
    for r in rows.collect():
        want = tokenizer.encode(r.text or "", add_special_tokens=False).ids + [2]
        pieces = sorted(found.pop(r.doc_id))
        assert [x for _, ids in pieces for x in ids] == want and len(pieces) == -(-len(want) // 256)
    assert not found


def test_best_fit_takes_the_fullest_sequence():
    assert [sorted(x) for x in best_fit([6, 5, 4, 3, 2], 10)] == [[0, 2], [1, 3, 4]]


def test_quality_measures_and_policies(docs):
    found = keyed(quality_report(docs).collect())
    assert (found[20].n_words, found[20].base_failed) == (1, True) and not found[17].kept
    assert found[23].failed_rules & 4 and found[23].n_symbols == 900
    assert found[25].n_dup_lines == 1 and found[0].kept
    costs = {r.rule: (r.failed, r.failed_alone) for r in ablation(ledger(docs)).collect()}
    assert costs["few_words"][0] == sum(r.n_words < 20 for r in ledger(docs).collect())


def test_fingerprints_follow_texts(docs):
    found, edited = keyed(fingerprints(docs).collect()), {r.doc_id: r for r in edit_report(docs).collect()}
    assert found[0].fingerprint == found[12].fingerprint != found[1].fingerprint
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    text, after = texts[1], texts[2]
    want = text[:len(text) - len(text) // 2] + after[:len(text) // 2]
    assert edited[1].edited_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert edited[12].near_next == 1.0 and edited[1].near_edited > edited[1].near_next


def test_languages_are_told_apart_on_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    held = F.col("doc_id") % 4 == 0
    found = identify_languages(docs.where(held), fit(docs.where(~held))).join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_small_languages_train_with_all_their_texts(spark, monkeypatch):
    monkeypatch.setattr("fiscalspark.llm.languages.MOST_CHARACTERS", 20_000)
    rows = [(k, "made up " * 100, "large") for k in range(200)] + [(k, "peu de mots", "small") for k in range(200, 205)]
    found = Counter(sample(spark.createDataFrame(rows, "doc_id long, text string, lang string"))[1])
    assert found["small"] == 5 and 10 < found["large"] < 45


def test_shards_have_equal_bytes_and_gapless_slots(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    rows = shard_documents(docs, 8).collect()
    sizes, slots = Counter(), defaultdict(list)
    for r in rows:
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and len(sizes) == 8
    assert max(sizes.values()) < 1.1 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_odd_rows_all_get_a_shard(docs):
    assert shard_documents(docs, target_bytes=20_000).where("shard IS NULL OR slot IS NULL").count() == 0


def test_mix_reaches_targets_and_repeats(docs):
    mixed, pieces = mix_sources(docs)
    rows = mixed.collect()
    assert len(rows) == docs.count() and all(r.taken <= 3 * r.size for r in rows)
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())
    assert pieces.agg(F.sum("length")).first()[0] == sum(taken.values())
    again = mix_sources(docs.repartition(5))[0].collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_url_rules_and_exact_cascade(spark):
    urls = ["http://A.Example.org/en/7?x", "https://org/", "ftp://x.org", "no url", None, "http://bad.net/a#b", "http://good.net", "http://bad.net"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id int, url string")
    blocked = spark.createDataFrame([("bad.net",), (None,), ("unseen.net",)], "key string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
             filter_urls(pages, {"org/": "allow", "example.org/en/": "block"}, blocked).collect()}
    assert found == {0: ("a.example.org", "/en/7", "example.org/en/", "block"), 1: ("org", "/", "org/", "allow"),
                     2: ("x.org", "", None, "allow"), 3: ("", "", None, "allow"), 4: ("", "", None, "allow"),
                     5: ("bad.net", "/a", None, "block"), 6: ("good.net", "", None, "allow"), 7: ("bad.net", "", None, "block")}
    universe = spark.range(20_000).select(F.col("id").cast("string").alias("key"))
    cascade = FilterCascade(universe.where("cast(key AS long) % 7 = 0"), universe)
    assert len(cascade.levels) > 1
    assert universe.where(cascade.holds(F.col("key")) != (F.col("key").cast("long") % 7 == 0)).count() == 0
    assert filter_urls(pages.limit(0), {}, blocked).collect() == []


@pytest.mark.parametrize("n", [1, 2, 30])
def test_groups_are_settled_like_all_pairs(n):
    """Made-up strings that share more or less before and after an anchor."""
    rng = np.random.default_rng(n)
    length, base = repeated_passages.LENGTH, rng.integers(97, 99, 700, np.uint8).tobytes()
    for _ in range(30):
        group = {}
        for _ in range(n):
            a, b = int(rng.integers(209, length)), int(rng.integers(0, 191))
            after = base[191:191 + a] + rng.integers(99, 102, length - a, np.uint8).tobytes()
            group[after[:int(rng.integers(a, length + 1))].ljust(length, b"\xff") + base[:191][::-1][:b] + rng.integers(99, 101, 191 - b, np.uint8).tobytes()] = 1
        strings = [(s[:length].rstrip(b"\xff"), s[length:]) for s in sorted(group)]
        want = []
        for i, (after, before) in enumerate(strings):
            shared = [(len(os.path.commonprefix([after, x])), len(os.path.commonprefix([before, y]))) for j, (x, y) in enumerate(strings) if i != j]
            if full := [(x, y) for x, y in shared if x + y >= length]:
                want.append((length - max(x for x, _ in full), max(y for _, y in full)))
        assert [(r[1], r[2]) for r in repeated_passages._settle(sorted(group.items()), [])] == want


def test_long_lists_of_hosts_are_exact_in_filters_and_in_a_join(spark, monkeypatch):
    pages = spark.range(30_000).selectExpr("id AS page_id", "concat('http://host', id % 20000, '.net/') AS url")
    listed = spark.range(0, 1_000_000, 3).selectExpr("concat('host', id, '.net') AS key")
    for most in (64_000_000, 100):
        monkeypatch.setattr("fiscalspark.llm.url_filter.MOST_BYTES", most)
        found = filter_urls(pages, {}, listed)
        assert found.count() == 30_000 and found.where("(verdict = 'block') != (page_id % 20000 % 3 = 0)").count() == 0


def test_spam_words_are_whole_parts_of_host_names(spark):
    hosts = {"best-casino.example.net": True, "pills.example.org": True, "alphabets.org": False, "spills.org": False, "": False}
    rows = spark.createDataFrame([(h,) for h in hosts], "host string").select("host", spam_host(F.col("host")).alias("spam")).collect()
    assert {r.host: r.spam for r in rows} == hosts


def test_texts_without_a_letter_have_no_language(spark):
    docs = spark.createDataFrame([(k, t, "en") for k, t in enumerate(["a made up text", "another one", "½ 5²", "_", "½ a"])], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(docs, fit(docs)).collect()}
    assert found == {0: "en", 1: "en", 2: "und", 3: "und", 4: "en"}


def test_special_tokens_in_a_text_keep_their_ids(spark):
    from tokenizers import Tokenizer

    texts = ["Made UP <|endoftext|> text", "<|ENDOFTEXT|> text", "a<|endoftext|>b"]
    want = [Tokenizer.from_file(TOKENIZER).encode(t, add_special_tokens=False).ids + [2] for t in texts]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in pack(docs, TOKENIZER).orderBy("doc_id").collect()] == want


def test_quality_measures_match_brute_force(docs):
    def measure(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
        repeated = {k for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        n = len(words)
        return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated),
                n < 20 or 100 * len(repeated) > 30 * n)

    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = Counter((r.doc_id, *(r[c] for c in columns)) for r in quality_report(docs).collect())
    assert found == Counter((r.doc_id, *measure(r.text or "")) for r in docs.collect())


def test_mix_targets_match_brute_force(docs):
    sizes = Counter()
    for r in docs.collect():
        sizes[r.source] += len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, targets, left = {s: k % 3 + 1 for k, s in enumerate(names)}, {}, sum(sizes.values())
    while len(targets) < len(names):
        open_ones = [s for s in names if s not in targets]
        share = left / sum(weights[s] for s in open_ones)
        full = [s for s in open_ones if share * weights[s] > 3 * sizes[s]] or open_ones
        for s in full:
            targets[s] = min(3 * sizes[s], share * weights[s])
        left -= sum(targets[s] for s in full)
    source = {r.doc_id: r.source for r in docs.collect() if r.doc_id is not None}
    for r in mix_sources(docs)[0].where("doc_id IS NOT NULL").collect():
        assert r.source_size == sizes[source[r.doc_id]] and r.target == pytest.approx(targets[source[r.doc_id]])


def test_edits_and_likeness_match_brute_force(docs):
    rows = sorted(((r.doc_id, r.text) for r in docs.collect()), key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    marks = defaultdict(set)
    for r in fingerprints(docs).collect():
        marks[r.doc_id].add(r.fingerprint)
    found, want = Counter(), Counter()
    for r in edit_report(docs).collect():
        found[r.doc_id, r.n_chars, r.edited_sha256] += 1
        assert r.fingerprint in marks[r.doc_id]
        assert r.near_edited == likeness(r.fingerprint, r.edited_fingerprint) and 0 <= r.near_next <= 1
    for (key, text), (_, after) in zip(rows, rows[1:] + rows[:1], strict=True):
        text, after = text or "", after or ""
        want[key, len(text), hashlib.sha256((text[:len(text) - len(text) // 2] + after[:len(text) // 2]).encode()).hexdigest()] += 1
    assert found == want


def test_shards_match_brute_force(docs):
    want = Counter((r.doc_id, len((r.text or "").encode()) + 1, zlib.crc32((r.text or "").encode())) for r in docs.collect())
    rows = shard_documents(docs, 3).collect()
    assert Counter((r.doc_id, r.size, r.text_crc32) for r in rows) == want
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r.size
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r.size for r in rows)
