"""Concatenate and cut: all documents in one stream of tokens, cut into equal windows.

The first pass writes each document's ids with its place in its partition, and the
token totals of the partitions. Sums over these totals give every partition, and so
every document, its place in the whole stream. The second pass cuts: a document that
crosses a window boundary has one record for each window it touches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fiscalspark.llm.storage import stored
from fiscalspark.llm.tokens import word_tokenizer
from fiscalspark.llm.words import slices

WINDOW = 4096
END = 2


def token_stream(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", end: int = END) -> DataFrame:
    """Every document's ``ids`` (unsigned 32-bit, little-endian) and ``begin``, its place in the stream of all tokens."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, at = word_tokenizer(tokenizer, end), TaskContext.get().partitionId(), 0
        for batch in slices(batches, "text"):
            ids, bounds = words.encode(batch.column("text"))
            rows = pa.Array.from_buffers(pa.binary(), batch.num_rows, [
                None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(batch.num_rows, part, np.int32)), pa.array(at + bounds[:-1]), rows],
                ["id", "part", "within", "ids"])
            at += len(ids)

    kind = source.schema["id"].dataType.simpleString()
    encoded = stored(source.mapInArrow(encode, f"id {kind}, part int, within long, ids binary"), "tokens")
    totals = encoded.groupBy("part").agg(F.sum(F.octet_length("ids") / 4).cast("long").alias("total"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"))
    return encoded.join(F.broadcast(offsets), "part").select("id", (F.col("before") + F.col("within")).alias("begin"), "ids")


def pack(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
         window: int = WINDOW, end: int = END) -> DataFrame:
    """One row per piece: ``id``, ``start`` and ``length`` in the document, ``ids``, ``doc_tokens``, ``sequence_id``, ``offset``.

    ``tokenizer`` is the path of a tokenizer file that drops white space. Every
    document ends with the id ``end``; null and empty texts have this id alone. All
    sequences but the last are full. Repeated rows are packed each time they occur,
    null ids are kept, other columns are not read.
    """
    stream = token_stream(docs, tokenizer, id_col, text_col, end)
    kind = stream.schema["id"].dataType.simpleString()

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, begin, ids in zip(*(batch.column(c).to_pylist() for c in ("id", "begin", "ids")), strict=True):
                n, at = len(ids) // 4, 0
                while at < n:
                    sequence, offset = divmod(begin + at, window)
                    length = min(n - at, window - offset)
                    piece = ids[4 * at:4 * (at + length)]
                    rows.append((key, at, length, piece, zlib.crc32(piece), n, sequence, offset))
                    at += length
            names = ["id", "start", "length", "ids", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            types = [batch.schema.field("id").type, pa.int64(), pa.int64(), pa.binary(), *[pa.int64()] * 4]
            columns = zip(*rows, strict=True) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return stream.mapInArrow(cut, f"id {kind}, start long, length long, ids binary, ids_crc32 long, doc_tokens long, "
                                  "sequence_id long, offset long").withColumnRenamed("id", id_col)


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences: ``sequence_id`` and ``ids``, all its pieces' ids in order."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(ordered.alias("pieces")).select(
        "sequence_id", F.aggregate("pieces", F.lit(b""), lambda all_ids, p: F.concat(all_ids, p["ids"])).alias("ids"))
