"""Document fingerprints that estimate how much texts share: bottom-k sketches.

A sketch holds the ``k`` smallest hashes of a text's distinct shingles, in
ascending order. Equal shingles hash alike everywhere, so the smallest hashes
of two texts together are a fair sample of all their shingles, and how many of
these both texts have tells how alike they are. Sketches merge: the smallest
hashes of several sketches are those of all their texts joined. A text with
fewer than ``k`` shingles is held whole, and estimates from it are exact.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Estimates of a share p are off by sqrt(p(1-p)/k) on average: 0.04 at most.
K = 128
HASHES = 2.0**64


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, k: int = K, shingle: int = 5) -> Column:
    """The ``k`` smallest 64-bit hashes of the text's runs of ``shingle`` words.

    A-Z are lower-cased. A text of fewer words is one run; null, empty and
    blank texts have no words and an empty sketch.
    """
    words = F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SPACE), "")

    def runs(hashes: Column) -> Column:
        starts = F.slice(hashes, 1, F.greatest(F.size(hashes) - shingle + 1, F.least(F.size(hashes), F.lit(1))))
        return F.transform(starts, lambda first, i: F.xxhash64(first, *(F.get(hashes, i + n) for n in range(1, shingle))))

    hashed = _let(F.transform(words, lambda word: F.xxhash64(word)), runs)
    return F.slice(F.sort_array(F.array_distinct(hashed)), 1, k)


def resemblance(a: Column, b: Column, k: int = K) -> Column:
    """The share of two texts' distinct shingles that both have, from 0 to 1; two empty sketches are alike."""
    return _let(F.slice(F.sort_array(F.array_union(a, b)), 1, k), lambda both: F.when(F.size(both) == 0, 1.0).otherwise(
        F.size(F.array_intersect(F.array_intersect(both, a), b)) / F.size(both)))


def containment(a: Column, b: Column, k: int = K) -> Column:
    """The share of the first text's distinct shingles that the second has too; 1 if the first has none.

    Counts hashes up to where both sketches are complete. If the first text has
    none there, nothing is known of its part, and the result is null.
    """
    complete = lambda s: F.when(F.size(s) >= k, F.element_at(s, -1))
    end = F.least(complete(a), complete(b))
    seen = F.filter(a, lambda h: end.isNull() | (h <= end))
    return F.when(F.size(a) == 0, 1.0).otherwise(_let(seen, lambda own: F.when(
        F.size(own) > 0, F.size(F.array_intersect(own, b)) / F.size(own))))


def distinct_shingles(own: Column, k: int = K) -> Column:
    """About how many distinct shingles a sketch stands for; exact below ``k``."""
    reached = (F.element_at(own, -1).cast("double") + HASHES / 2 + 1) / HASHES
    return F.when(F.size(own) < k, F.size(own).cast("double")).otherwise((k - 1) / reached)


def merge(sketches: DataFrame, *keys: str, k: int = K) -> DataFrame:
    """One sketch for all rows of ``sketches`` (the ``keys`` and sketch) that share their keys.

    Returns the keys and sketch, as if all texts of a group were one. Hashes
    are grouped one by one and every task keeps its ``k`` smallest before the
    last shuffle, so a group of any size is no burden for one task. Groups
    without any hash have an empty sketch, and null keys make groups too.
    """
    key = F.struct(*keys).alias("key") if keys else F.struct(F.lit(0)).alias("key")
    hashes = sketches.select(key, F.explode_outer("sketch").alias("hash")).distinct()
    place = F.row_number().over(Window.partitionBy("key").orderBy(F.col("hash").asc_nulls_last()))
    least = hashes.withColumn("place", place).filter(F.col("place") <= k)
    return least.groupBy("key").agg(F.sort_array(F.collect_list("hash")).alias("sketch")).select("key.*", "sketch").select(
        *keys, "sketch")


def as_text(own: Column) -> Column:
    """A sketch as 16 lower-case hex digits for each hash."""
    return F.array_join(F.transform(own, lambda h: F.lower(F.lpad(F.hex(h), 16, "0"))), "")


def sketch_documents(docs: DataFrame, k: int = K, shingle: int = 5) -> DataFrame:
    """``docs`` with column sketch, of column text; every row and all other columns stay."""
    return docs.withColumn("sketch", sketch(F.col("text"), k, shingle))
