"""Finding and removing benchmark passages in training texts.

The benchmark's word windows are hashed and broadcast; every window of every
text is looked up there while the text is scanned, and only windows that also
hold the same words count. Nothing but hits is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What lies between words: ASCII other than digits and letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Windows up to which the benchmark is broadcast: about 1 GB with 13 words each.
MOST_BROADCAST = 4_000_000


def words(text: Column) -> Column:
    """The words of a text after lower-casing A-Z; none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lower, BETWEEN), "")


def benchmark_windows(benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Every distinct run of ``size`` words of ``benchmark`` (item_id, text), with its items.

    A shorter item is one window. Returns window, n (its words), items (without
    nulls) and key, its hash.
    """
    items = benchmark.select("item_id", words(F.col("text")).alias("w")).filter(F.size("w") > 0)
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("w") - size + 1, F.lit(1)))).alias("at")
    runs = items.select("item_id", "w", starts).select("item_id", F.slice("w", F.col("at"), size).alias("window"))
    return runs.groupBy("window").agg(F.collect_set("item_id").alias("items")).select(
        "window", F.size("window").alias("n"), "items", F.xxhash64("window").alias("key"))


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = 13) -> DataFrame:
    """Which words of ``docs`` (doc_id, text) lie in a window of ``benchmark`` (item_id, text).

    Returns for each row of ``docs``: doc_id, n_words, n_hit (words within any
    occurrence of a window), spans (first and last word of each occurrence) and
    items (those that occur, as sorted strings). Null and empty texts have no
    words, an empty benchmark has no windows, and repeated rows stay apart. An
    item without an item_id still marks words. Other columns are ignored.
    """
    windows = benchmark_windows(benchmark, size)
    lengths = {n: many for n, many in windows.groupBy("n").count().collect()}
    if sum(lengths.values()) <= MOST_BROADCAST:
        windows = F.broadcast(windows)
    text = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), words(F.col("text")).alias("w"))
    scan = text.select("doc_id", "row", "w", F.posexplode_outer("w").alias("at", "word"))
    sizes = F.explode(F.array(*(F.lit(n) for n in sorted(lengths) or [size]))).alias("length")
    runs = scan.select("doc_id", "row", "w", "at", sizes).select(
        "doc_id", "row", "at", F.size("w").alias("n_words"),
        F.when(F.col("at").isNotNull(), F.slice("w", F.coalesce("at", F.lit(0)) + 1, F.col("length"))).alias("run"))
    met = runs.join(windows, (F.xxhash64("run") == F.col("key")) & (F.col("run") == F.col("window")), "left")
    hits = met.filter(F.col("key").isNotNull() | F.coalesce(F.col("at") == 0, F.lit(True)))
    span = F.when(F.col("key").isNotNull(), F.struct(F.col("at").alias("first"), (F.col("at") + F.col("n") - 1).alias("last")))
    found = hits.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.collect_set(span).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("items"))).alias("items"))
    covered = F.flatten(F.transform("spans", lambda s: F.sequence(s["first"], s["last"])))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct(covered)).alias("n_hit"), "spans",
        F.array_sort(F.transform("items", lambda i: i.cast("string"))).alias("items"))


def is_contaminated(one_in: int = 20) -> Column:
    """Whether at least one in ``one_in`` of a text's words lies in a benchmark passage."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 13, one_in: int = 20) -> DataFrame:
    """``docs`` without those that hold benchmark passages in at least one in ``one_in`` words.

    All columns stay. Rows without a doc_id can't be named for removal and stay;
    rows that share a doc_id go together.
    """
    bad = find_passages(docs, benchmark, size).filter(is_contaminated(one_in)).select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)
