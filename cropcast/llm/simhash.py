"""Near-duplicate texts by SimHash fingerprints and multi-index hashing.

A fingerprint has 64 bits; similar texts differ in few of them. To find all
fingerprints within 2r bits of each other without comparing pairs, each one is
entered in a table under every value that it takes when up to r bits flip (a
small Hamming ball). Two fingerprints meet at an entry exactly if they differ
in at most 2r bits: the value half-way between them lies in both balls. For
r = 1 an entry holds at most 65 fingerprints, whatever the size of a group of
copies, and linking each with the next in its entry keeps every link's
component together.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.llm.components import connected_components
from cropcast.llm.encoding import in_batches, rows
from cropcast.session import run_folder
from cropcast.sources.sinks import write_parquet

WORD = re.compile(rb"[^ \t-\r]+")
BLOCK = 1 << 16


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """A bit is set if it is set in over half the XXH64 hashes (seed 42) of the text's shingles.

    Shingles are runs of ``shingle`` words, repeats included, after lower-casing
    A-Z; a shorter text is one shingle, and a text without words has
    fingerprint 0. The result is a signed 64-bit integer.
    """
    words = WORD.findall(text.lower())
    if not words:
        return 0
    last = max(len(words) - shingle, 0)
    ones = np.zeros(64, np.int64)
    for at in range(0, last + 1, BLOCK):
        end = min(at + BLOCK, last + 1)
        runs = zip(*(words[at + k : end + k] for k in range(shingle))) if last or len(words) == shingle else [words]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(run), 42) for run in runs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > last + 1, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """doc_id and fingerprint of every row of ``docs`` (doc_id, text); a null text counts as empty."""
    schema = pa.schema([("doc_id", pa.int64()), ("fingerprint", pa.int64())])

    def hashed(batches):
        return in_batches(((i, fingerprint(t or b"", shingle)) for i, t in rows(batches, "doc_id", "text")), schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary").alias("text")).mapInArrow(
        hashed, "doc_id long, fingerprint long")


#: What the ball of one bit around 0 holds: 0, and each single bit.
FLIPS = [0, *(1 << bit for bit in range(63)), -(1 << 63)]


def links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """Edges (a, b) that connect exactly the fingerprints with a chain of steps of ``max_bits`` at most.

    Each fingerprint makes 65 entries for 1 or 2 bits, 2,081 for 3 or 4, and 43,745 for 5 or 6.
    """
    if max_bits < 0:
        raise ValueError("max_bits must be 0 or more")
    radius = (max_bits + 1) // 2
    entries = prints.select(F.col("fingerprint").alias("entry"), "fingerprint")
    for step in range(radius):
        entries = entries.select("entry", "fingerprint", F.explode(F.array(*map(F.lit, FLIPS))).alias("flip")).select(
            F.col("entry").bitwiseXOR(F.col("flip")).alias("entry"), "fingerprint")
        entries = entries.distinct() if step else entries
    at_entry = Window.partitionBy("entry")
    if max_bits % 2:  # two may be too far apart, but all are near enough to one that is closer to the entry
        closer = F.bit_count(F.col("entry").bitwiseXOR(F.col("fingerprint"))) < radius
        other = F.min(F.when(closer, F.col("fingerprint"))).over(at_entry)
    else:
        other = F.lag("fingerprint").over(at_entry.orderBy("fingerprint"))
    met = entries.select(F.col("fingerprint").alias("a"), other.alias("b"))
    return met.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Group ``docs`` (doc_id, text) whose fingerprints are linked, directly or through others.

    Returns doc_id, fingerprint (a signed 64-bit integer) and component_id, the
    smallest doc_id of the group, one row for each row of ``docs``. Texts
    without words form one group. A null doc_id is never a group's smallest
    unless the group has no other. An empty table gives no rows; other columns
    are ignored.
    """
    out = run_folder(docs.sparkSession, "near_duplicates")
    hashed = write_parquet(fingerprints(docs, shingle), f"{out}/fingerprints")
    first = write_parquet(hashed.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), f"{out}/distinct")
    roots = connected_components(links(first, max_bits)).withColumnRenamed("node", "fingerprint")
    rooted = write_parquet(first.join(roots, "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")), f"{out}/rooted")
    smallest = write_parquet(rooted.groupBy("root").agg(F.min("first").alias("component_id")), f"{out}/groups")
    groups = write_parquet(rooted.join(smallest, "root").select("fingerprint", "component_id"), f"{out}/members")
    return hashed.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest doc_id.

    All columns stay. Of rows that share a doc_id one stays; rows without a
    doc_id can't be told apart by it and all stay.
    """
    groups = write_parquet(near_duplicates(docs, shingle, max_bits),
                           f"{run_folder(docs.sparkSession, 'near_duplicates')}/groups")
    copies = groups.filter("component_id < doc_id").select("doc_id").distinct()
    repeated = groups.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    kept = docs.join(copies, "doc_id", "left_anti")
    once = kept.join(repeated, "doc_id", "left_anti")
    return once.unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(docs.columns)


def as_hex(value: Column) -> Column:
    """A signed 64-bit integer's bits as 16 lower-case hex digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))
