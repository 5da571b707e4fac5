"""From a table of documents to packed training sequences.

``STAGES`` are applied in order. Each takes (spark, docs, folder) and returns a
DataFrame, which is written as Parquet and read again as the next one's ``docs``. All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fiscalspark.functions import row_hash
from fiscalspark.llm.mixing import mix_sources
from fiscalspark.llm.near_duplicates import near_duplicates
from fiscalspark.llm.packing import pack
from fiscalspark.llm.quality_rules import fails, ledger
from fiscalspark.llm.queries import documents, tokenizer_file
from fiscalspark.llm.repeated_passages import remove_repeats
from fiscalspark.llm.storage import stored

#: Documents that share so many percent of their five-word shingles are near copies.
NEAR_PERCENT = 80
#: Passages of more words may not occur twice.
MOST_REPEATED_WORDS = 50


def _whole(docs: DataFrame) -> DataFrame:
    """Each row as one value ``row`` beside its ``text``, to pass through an operator in place of an id."""
    return docs.select(F.struct(*docs.columns).alias("row"), "text")


def _keyed(docs: DataFrame, *keys: Column) -> DataFrame:
    """The rows as ``text`` and ``row``, which holds all other columns, with keys of their own, as ids may be null or repeated."""
    return docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), "text", *keys)


def _unkeyed(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return rows.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])


def reject_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that fail no quality rule. Null and empty texts have too few words and go."""
    return ledger(_whole(docs), "row").where(~fails("v1")).select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies: the one with the least id, a null id last.

    Of repeated rows one stays. Texts without words are no copies of each other and all stay.
    """
    rows = stored(_keyed(docs, row_hash(docs.columns).alias("hash"), F.monotonically_increasing_id().alias("number")), "numbered")
    order = F.struct(F.col("row.doc_id").isNull().alias("unknown"), F.col("row.doc_id"), "hash", "number")
    groups = near_duplicates(rows, "number", percent=NEAR_PERCENT).select("number", "component_id")
    kept = rows.select("number", order.alias("order")).join(groups, "number") \
        .groupBy("component_id").agg(F.min("order")["number"].alias("number"))
    return _unkeyed(rows.join(kept, "number", "left_semi"), docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those with no text left go, as do null and empty texts."""
    rest = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = remove_repeats(docs.select(F.struct(*rest).alias("row"), "text"), "row", most_words=MOST_REPEATED_WORDS) \
        .where("trim(kept_text) != ''")
    return cut.select("row.*", F.col("kept_text").alias("text"), F.length("kept_text").cast("long").alias("n_chars")) \
        .select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document wherever the mix draws its first word, so that sources reach their weights.

    The documents follow each other in the order of the mix, which puts copies apart and
    sources side by side. Null and empty texts have no words and go. Equal rows count each time.
    """
    key = F.struct(row_hash(docs.columns).alias("a"), row_hash(docs.columns, 1).alias("b")).alias("key")
    rows = _keyed(docs, key)
    narrow = docs.select(key, "text", "source")
    drawn = mix_sources(narrow, "key")[1].where("start = 0").select("key", "shard", "place")
    distinct = rows.groupBy("key").agg(F.first("row").alias("row"), F.first("text").alias("text"))
    return _unkeyed(distinct.join(drawn, "key").sortWithinPartitions("shard", "place", "key"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens, with their ids. A null or empty text has its end token alone."""
    return pack(docs, tokenizer_file())


STAGES = [
    ("quality rules", reject_poor_documents),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
