"""Quality rules as a ledger of failure bits.

Every rule is evaluated once, and its failure is kept as one bit beside the
measurements. A policy is a set of rules, so another policy, or one without a
certain rule, is judged from the bits alone, without reading texts again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
VISIBLE = r"[^\x20\x09-\x0D]"
SYMBOL = r"[#*$%&|<>]"

#: When a text fails each rule. The order gives a rule its bit, so new rules go last.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines >= 3 and 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 2 * n_words or word_chars > 20 * n_words",
    "capitals": "2 * n_capitals > word_chars",
}
#: The rules of each policy. A policy in use stays as it is; a change gets a new name.
POLICIES = {
    "base": ("too_few_words", "repeated_words"),
    "v1": tuple(RULES),
}
MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_capitals", "n_lines", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame) -> DataFrame:
    """Measure ``docs`` (doc_id, text): doc_id and ``MEASUREMENTS``, one row for each row.

    n_repeat_words counts the words that lie in a run of three words found
    twice or more in the text; n_dup_lines the lines that repeat an earlier
    one, lines without words left out. A null text has no words.
    """
    text = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("t"))
    split = text.select(
        "doc_id", F.array_remove(F.split("t", SPACE), "").alias("w"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(VISIBLE)).alias("lines"),
        F.regexp_count("t", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count("t", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"))
    # Runs of three are hashed and sorted to bring equal ones together. Each hash gives up its low
    # bits, as many as it takes, for the run's place in the text; the full hashes confirm a repeat.
    runs = split.select(
        "*", F.transform(F.slice("w", 1, F.greatest(F.size("w") - 2, F.lit(0))),
                         lambda w, i: F.xxhash64(w, F.get("w", i + 1), F.get("w", i + 2))).alias("runs"),
        (F.pow(F.lit(2), F.length(F.bin(F.size("w")))).cast("long") - 1).alias("low"))
    placed = runs.withColumn("placed", F.sort_array(F.transform("runs", lambda h, i: (
        h.bitwiseAND(F.bitwise_not("low")).bitwiseOR(i.cast("long"))))))

    def both_if_equal(a: Column, b: Column) -> Column:
        left, right = (x.bitwiseAND(F.col("low")).cast("int") for x in (a, b))
        same = (a.bitwiseXOR(b) <= F.col("low")) & (a.bitwiseXOR(b) >= 0) & (F.get("runs", left) == F.get("runs", right))
        return F.when(same, F.array(left, right))

    following = F.slice("placed", 2, F.greatest(F.size("placed"), F.lit(1)))
    repeats = placed.withColumn("at", F.array_distinct(F.flatten(F.array_compact(
        F.zip_with("placed", following, both_if_equal)))))
    covered = F.array_distinct(F.flatten(F.transform("at", lambda i: F.array(i, i + 1, i + 2))))
    return repeats.select(
        "doc_id", F.size("w").cast("long").alias("n_words"),
        F.length(F.array_join("w", "")).cast("long").alias("word_chars"), "n_symbols", "n_capitals",
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(covered).cast("long").alias("n_repeat_words"))


def mask(rules: tuple[str, ...]) -> int:
    """The bits of some rules."""
    return sum(1 << list(RULES).index(rule) for rule in rules)


def ledger(docs: DataFrame) -> DataFrame:
    """Measurements of ``docs`` (doc_id, text) and ``failures``, a bit for each rule that the text fails.

    One row for each row of ``docs``; null and empty texts fail as texts
    without words. An empty table gives an empty ledger; other columns are
    ignored.
    """
    bits = [F.when(F.expr(fails), F.lit(mask((rule,)))).otherwise(0) for rule, fails in RULES.items()]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measure(docs).withColumn("failures", failures)


def passes(policy: str) -> Column:
    """Whether a row of the ledger fails none of the policy's rules."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablations(entries: DataFrame, policy: str) -> DataFrame:
    """What each rule of a policy does: rule, n_failed, and n_only, the texts kept if that rule alone went.

    Works on counts by bit pattern, of which there are few however many texts.
    """
    patterns = entries.groupBy(F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))).alias("bits")).count()
    rules = F.explode(F.array(*(F.struct(F.lit(r).alias("rule"), F.lit(mask((r,))).alias("bit"))
                                for r in POLICIES[policy]))).alias("r")
    seen = patterns.select("bits", "count", rules)
    counted = lambda held: F.sum(F.when(held, F.col("count")).otherwise(0))
    return seen.groupBy(F.col("r.rule").alias("rule")).agg(
        counted(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("n_failed"),
        counted(F.col("bits") == F.col("r.bit")).alias("n_only"))
