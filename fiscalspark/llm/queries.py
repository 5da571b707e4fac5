"""The operators applied to whole tables of a folder: ``query(spark, folder) -> DataFrame``."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.llm.fingerprints import edit_report
from fiscalspark.llm.languages import fit, identify_languages
from fiscalspark.llm.merkle import FIELDS, leaf, manifest
from fiscalspark.llm.mixing import mix_sources
from fiscalspark.llm.near_duplicates import near_duplicates
from fiscalspark.llm.packed_batches import packed_batches
from fiscalspark.llm.packing import pack
from fiscalspark.llm.quality_rules import quality_report
from fiscalspark.llm.repeated_passages import remove_repeats
from fiscalspark.llm.resampling import resample
from fiscalspark.llm.shards import shard_documents
from fiscalspark.llm.token_counts import count_tokens
from fiscalspark.llm.url_filter import filter_urls, spam_host, url_host


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


#: Verdicts by host and beginning of the path.
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}


def page_url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page, by rules and by the list of those hosts whose names hold words of spam sites."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    host = url_host(F.col("url"))
    return filter_urls(pages, URL_RULES, pages.where(spam_host(host)).select(host.alias("key")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_report(documents(spark, folder)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "failed_rules")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies and kept document of every document."""
    return near_duplicates(documents(spark, folder))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its edited text, with their likeness."""
    return edit_report(documents(spark, folder))


def tokenizer_file() -> str:
    """The word tokenizer in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_packing(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces into which all documents are cut when packed into sequences of 4096 tokens."""
    return pack(documents(spark, folder), tokenizer_file()).drop("ids")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents, by id, is held out from training."""
    docs = documents(spark, folder)
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4) == 2
    model = fit(docs.where(~held_out))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def document_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into whole training sequences of 4096 ids."""
    return packed_batches(documents(spark, folder), tokenizer_file())


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes."""
    placed = shard_documents(documents(spark, folder), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    return mix_sources(documents(spark, folder))[0]


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages that occur elsewhere."""
    return remove_repeats(documents(spark, folder))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 2048 tokens."""
    return count_tokens(documents(spark, folder), tokenizer_file())


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Proof of every document in the hash tree of all, by language. To show that changes are
    found, a third of the documents present themselves with their text in lower case."""
    folded = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = leaf([folded if f == "text" else f for f in FIELDS])
    third = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return manifest(documents(spark, folder), claimed=F.when(third, changed))


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn by the likeness of their words to the benchmark's."""
    return resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
