"""Token ids on disk with constant-time access by document key.

Documents are sorted by key and written as shards. A shard is one row of a
Parquet table, so Spark commits it whole, on any storage that Spark writes to:

* ``payload``: the ids of its documents in a row, little-endian;
* ``ends``: where each document ends in the payload (unsigned 64-bit);
* ``seeds`` and ``slots``: a minimal perfect hash of its keys. Each slot holds
  a 32-bit fingerprint of the key, its first document and how many follow
  under the same key, so a lookup reads one seed and one slot, and keys that
  are not stored are turned away by the fingerprint;
* ``keys``: the keys in order, for reading everything.

Columns ``min_key`` and ``max_key`` let Spark skip shards without the key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.llm.encoding import encoder, id_type, in_batches, part_starts, rows

SHARD_TOKENS = 2_000_000
SLOT = np.dtype([("print", "<u4"), ("first", "<u4"), ("copies", "<u4")])
SHARDS = pa.schema([("part", pa.int32()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                    ("min_key", pa.int64()), ("max_key", pa.int64()), ("without_key", pa.int64()),
                    ("id_type", pa.string()), ("keys", pa.binary()), ("ends", pa.binary()),
                    ("seeds", pa.binary()), ("slots", pa.binary()), ("payload", pa.binary())])
SHARDS_DDL = ("part int, start long, n_tokens long, min_key long, max_key long, without_key long, "
              "id_type string, keys binary, ends binary, seeds binary, slots binary, payload binary")
FOUND = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])


def _mix(keys: np.ndarray, seed: int | np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of integer keys for each seed."""
    x = keys.astype(np.uint64) + np.asarray(seed, np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def perfect_hash(keys: np.ndarray) -> np.ndarray:
    """Seeds that send n distinct keys to the slots 0 to n-1, one key each.

    Keys are dealt into about n/2 buckets. The fullest buckets come first; all
    of one size try a seed together, and those whose keys fall on free slots
    that no bucket before them claims are done. A bucket of one key takes any
    slot left, written as -slot - 1.
    """
    n = len(keys)
    seeds = np.zeros(n // 2 + 1, np.int64)
    bucket = (_mix(keys, 0) % np.uint64(len(seeds))).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    sizes = np.bincount(bucket, minlength=len(seeds))
    starts = np.cumsum(sizes) - sizes
    free = np.ones(n, bool)
    for size in range(sizes.max(), 1, -1):
        waiting, seed = np.flatnonzero(sizes == size), 0
        own = keys[order[starts[waiting][:, None] + np.arange(size)]]
        while len(waiting):
            seed += 1
            slots = (_mix(own, seed) % np.uint64(n)).astype(np.int64)
            claimed, claims = np.unique(slots, return_index=True)
            won = np.zeros(slots.size, bool)
            won[claims] = free[claimed]
            done = won.reshape(slots.shape).all(axis=1)
            free[slots[done]] = False
            seeds[waiting[done]] = seed
            waiting, own = waiting[~done], own[~done]
    seeds[sizes == 1] = -np.flatnonzero(free) - 1
    return seeds


def slots_of(keys: np.ndarray, seeds: np.ndarray, n: int) -> np.ndarray:
    """The slot of each key; a key that was not built in gets some slot too."""
    seed = seeds[(_mix(keys, 0) % np.uint64(len(seeds))).astype(np.int64)]
    hashed = (_mix(keys, np.maximum(seed, 0)) % np.uint64(n)).astype(np.int64)
    return np.where(seed < 0, -seed - 1, hashed)


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 40) >> np.uint64(32)).astype(np.uint32)


class Shard:
    """One shard's documents, found by key."""

    def __init__(self, row: dict):
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.ends = np.frombuffer(row["ends"], "<u8").astype(np.int64)
        self.seeds = np.frombuffer(row["seeds"], "<i8")
        self.slots = np.frombuffer(row["slots"], SLOT)
        self.payload = np.frombuffer(row["payload"], row["id_type"])
        self.without_key = row["without_key"]

    def document(self, at: int) -> tuple[int, np.ndarray]:
        """Where document ``at`` starts in the shard, and its ids."""
        start = int(self.ends[at - 1]) if at else 0
        return start, self.payload[start : self.ends[at]].astype("<u4")

    def find(self, keys: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Key, start and ids of every document stored under ``keys``."""
        if len(self.slots) and len(keys):
            slots = self.slots[slots_of(keys, self.seeds, len(self.slots))]
            for key, known, slot in zip(keys.tolist(), slots["print"] == _fingerprint(keys), slots):
                first = int(slot["first"])
                if known and self.keys[first - self.without_key] == key:
                    for at in range(first, first + int(slot["copies"])):
                        yield key, *self.document(at)


def _shard(part: int, start: int, keys: list, ends: list[int], ids: list[bytes], kind: str) -> tuple:
    known = np.array([k for k in keys if k is not None], "<i8")
    without = len(keys) - len(known)
    distinct, first, copies = np.unique(known, return_index=True, return_counts=True)
    seeds = perfect_hash(distinct)
    slots = np.zeros(len(distinct), SLOT)
    if len(distinct):
        at = slots_of(distinct, seeds, len(distinct))
        slots["print"][at], slots["first"][at], slots["copies"][at] = _fingerprint(distinct), first + without, copies
    low, high = (int(known[0]), int(known[-1])) if len(known) else (None, None)
    return (part, start, ends[-1], low, high, without, kind, known.tobytes(), np.array(ends, "<u8").tobytes(),
            seeds.tobytes(), slots.tobytes(), b"".join(ids))


def write_ids(docs: DataFrame, path: str, vocabulary: str, end_id: int, shard_tokens: int = SHARD_TOKENS,
              control: bool = False) -> None:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order to a new folder.

    Each document is its ids and ``end_id``; a null or empty text is that id
    alone. Rows without a doc_id come first and are found only by reading
    everything; rows that share a doc_id are all kept, in the order of their
    texts' hashes. Other columns are ignored. Strings that look like control
    tokens are plain text unless ``control`` is set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = id_type(vocabulary, end_id)

    def shards(batches):
        encode, part = encoder(shared.value, control=control).encode, TaskContext.get().partitionId()

        def records():
            start, keys, ends, ids = 0, [], [], []
            for doc_id, text in rows(batches, "doc_id", "text"):
                own = np.append(encode(text), end_id).astype(kind)
                keys.append(doc_id)
                ends.append((ends[-1] if ends else 0) + len(own))
                ids.append(own.tobytes())
                if ends[-1] >= shard_tokens:
                    yield _shard(part, start, keys, ends, ids, kind)
                    start, keys, ends, ids = start + ends[-1], [], [], []
            if keys:
                yield _shard(part, start, keys, ends, ids, kind)

        return in_batches(records(), SHARDS, weight=11)

    order = (F.col("doc_id").asc_nulls_first(), F.col("tie"))
    (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
     .repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(shards, SHARDS_DDL).write.mode("errorifexists").parquet(path))


def read_ids(spark: SparkSession, path: str, keys: list[int] | None = None) -> DataFrame:
    """Documents of a written store: doc_id, start (ids of all documents before it), n_tokens, ids.

    With ``keys``, only shards that can hold one of them are read. Ids come as
    little-endian unsigned 32-bit integers. Every document that has a key is
    fetched through the shard's hash index.
    """
    stored = spark.read.parquet(path)
    starts = part_starts(spark, stored, "part", "n_tokens")
    if keys is not None:
        wanted = [F.lit(k).between(F.col("min_key"), F.col("max_key")) for k in keys]
        stored = stored.filter(reduce(or_, wanted, F.lit(False)))
    asked = None if keys is None else np.unique(np.array(keys, np.int64))

    def found(batches):
        def records():
            for batch in batches:
                for at in range(batch.num_rows):
                    row = batch.slice(at, 1).to_pylist()[0]
                    shard, start = Shard(row), row["start"] + row["before"]
                    if asked is None:
                        for i in range(shard.without_key):
                            offset, ids = shard.document(i)
                            yield None, start + offset, len(ids), ids.tobytes()
                    for key, offset, ids in shard.find(np.unique(shard.keys) if asked is None else asked):
                        yield key, start + offset, len(ids), ids.tobytes()

        return in_batches(records(), FOUND, weight=3)

    return stored.join(starts, "part").mapInArrow(found, "doc_id long, start long, n_tokens long, ids binary")
