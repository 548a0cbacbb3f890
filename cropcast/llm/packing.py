"""Packing documents into training sequences: concatenate and cut.

The first pass encodes every document where it lies and stores its ids with
their running position inside the partition. Prefix sums over the partitions'
totals then give every document its place in one long stream, and the second
pass cuts the stream into windows of equal length. Neither pass moves rows
between tasks, and only the last sequence can need padding.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.llm.encoding import encoder, id_type, in_batches, part_starts, rows
from cropcast.session import run_folder
from cropcast.sources.sinks import write_parquet

PIECES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
                    ("ids", pa.binary())])


def pack_documents(docs: DataFrame, vocabulary: str, end_id: int, length: int = 1024, control: bool = False) -> DataFrame:
    """Place every token of ``docs`` (doc_id, text) in exactly one window of ``length``.

    Returns one row for each piece of a document within a sequence: doc_id,
    start (its document's tokens before it), length, doc_tokens, sequence_id,
    offset (its place in the sequence) and ids (little-endian unsigned 32-bit).
    A document is its ids and ``end_id``; a null or empty text is that id
    alone. Repeated rows are packed as often as they occur, rows without a
    doc_id too. An empty table gives no pieces. Other columns are ignored.
    Strings that look like control tokens are plain text unless ``control`` is set.
    """
    if length < 1:
        raise ValueError("a sequence needs a length of at least 1")
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = id_type(vocabulary, end_id)
    stored = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("start", pa.int64()),
                        ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def encoded(batches):
        encode, part = encoder(shared.value, control=control).encode, TaskContext.get().partitionId()

        def records():
            start = 0
            for doc_id, text in rows(batches, "doc_id", "text"):
                ids = np.append(encode(text), end_id).astype(kind)
                yield doc_id, part, start, len(ids), ids.tobytes()
                start += len(ids)

        return in_batches(records(), stored, weight=4)

    tokens = write_parquet(
        docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            encoded, "doc_id long, part int, start long, n_tokens long, ids binary"),
        f"{run_folder(spark, 'packing')}/tokens")

    def cut(batches):
        def records():
            for doc_id, at, data in rows(batches, "doc_id", "at", "ids"):
                ids = np.frombuffer(data, kind).astype("<u4")
                start = 0
                while start < len(ids):
                    sequence, offset = divmod(at + start, length)
                    piece = ids[start : start + length - offset]
                    yield doc_id, start, len(piece), len(ids), sequence, offset, piece.tobytes()
                    start += len(piece)

        return in_batches(records(), PIECES, weight=6)

    placed = tokens.join(part_starts(spark, tokens, "part", "n_tokens"), "part")
    return placed.select("doc_id", (F.col("start") + F.col("before")).alias("at"), "ids").mapInArrow(
        cut, "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def sequences(pieces: DataFrame, length: int = 1024, pad_id: int = 0) -> DataFrame:
    """Join pieces to whole sequences: sequence_id, n_tokens and ids.

    A sequence shorter than ``length`` is padded to it with ``pad_id``, unless
    its token count is a power of two. At most ``length`` pieces meet in a group.
    """
    pad = pad_id.to_bytes(4, "little")
    parts = F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"])
    n = F.col("n_tokens")
    missing = F.when(F.bit_count(n) == 1, 0).otherwise(length - n).cast("int")
    joined = pieces.groupBy("sequence_id").agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
    return joined.select("sequence_id", "n_tokens", F.aggregate(
        F.concat("parts", F.array_repeat(F.lit(pad), missing)),
        F.lit(b""), lambda whole, part: F.concat(whole, part)).alias("ids"))
