"""Judging pages by address rules and by the company their hosts keep.

Rules allow or block parts of hosts outright. For all other pages trust starts
from hosts with allowed pages and follows links, and distrust starts from
hosts with blocked pages and goes against links, to those who link there. Both
are personalised PageRank on a graph of hosts; a host is blocked when its
distrust outweighs its trust.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cropcast.session import run_folder
from cropcast.sources.sinks import write_parquet

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: The host of each link or embedded file with an address of its own.
LINKED_HOST = r"""(?i)\b(?:href|src)\s*=\s*["']?(?:https?:)?//([^/"'?#\s>:]+)"""
#: IP addresses and names with empty parts have no domain above them.
NO_DOMAIN = r"^[\d.:]+$|^\.|\.\.|\.$"
#: Domains such as co.uk, below which anyone can have a name, join no hosts.
SHARED_DOMAIN = r"^(?:ac|co|com|edu|go|gov|ne|net|or|org|re)\.[a-z]{2}$"
DAMPING = 0.85
#: Ranks, 1 in all, are settled when so much or less moves between two stored rounds.
SETTLED = 1e-4
STORE_EVERY = 4


def host_of(url: Column) -> Column:
    """From the first :// up to /, ?, # or the end, A-Z lower-cased; empty without ://."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ?, # or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest of ``rules``, each a host and a path's start such as ``example.org/en/``, that fits; else null.

    A rule fits its host and all subdomains.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (len(r), r)):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith(f".{name}")) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule)).otherwise(found)
    return found


def host_links(pages: DataFrame) -> DataFrame:
    """Edges between hosts of ``pages`` (host, html): a, b and weight.

    A host links to those that its pages link to, by number of links. A host
    and the domain above it count as linked both ways, as one owner runs both,
    and so do that domain and the next one, whether they have pages or not.
    """
    linked = pages.select("host", F.explode(F.regexp_extract_all("html", F.lit(LINKED_HOST), 1)).alias("to")).groupBy(
        F.col("host").alias("a"), F.translate("to", UPPER, LOWER).alias("b")).agg(F.count("*").cast("double").alias("weight"))
    linked = write_parquet(linked, f"{run_folder(pages.sparkSession, 'host_links')}/linked")
    hosts = pages.select("host").union(linked.select("b")).distinct().filter(~F.col("host").rlike(NO_DOMAIN))
    labels = F.split("host", r"\.")
    domain = lambda start: F.array_join(F.slice(labels, start, F.size(labels)), ".")
    steps = F.transform(F.sequence(F.lit(1), F.size(labels) - 2), lambda i: F.struct(domain(i).alias("host"), domain(i + 1).alias("above")))
    above = hosts.filter(F.size(labels) > 2).select(F.explode(steps).alias("s")).select("s.*").filter(
        ~F.col("above").rlike(SHARED_DOMAIN)).distinct()
    owned = above.select(
        F.explode(F.array(F.struct(F.col("host").alias("a"), F.col("above").alias("b")),
                          F.struct(F.col("above").alias("a"), F.col("host").alias("b")))).alias("e"))
    edges = linked.union(owned.select("e.a", "e.b", F.lit(1.0)))
    return edges.filter("a != b and a != '' and b != ''").groupBy("a", "b").agg(F.sum("weight").alias("weight"))


def propagate(edges: DataFrame, seeds: DataFrame, damping: float = DAMPING, settled: float = SETTLED) -> DataFrame:
    """Personalised PageRank of trust along ``edges`` and of distrust against them.

    ``seeds`` (kind, host, weight) holds where trust and distrust start and how
    much of all there is. Returns kind, host and rank. What a host without links passes on is lost.
    Rounds go on until every host that can be reached has a rank and the sum
    of all changes between two stored rounds is ``settled`` at most.
    """
    out = run_folder(edges.sparkSession, "link_trust")
    ways = edges.select(F.explode(F.array(
        F.struct(F.lit("trust").alias("kind"), F.col("a").alias("host"), F.col("b").alias("to"), "weight"),
        F.struct(F.lit("distrust").alias("kind"), F.col("b").alias("host"), F.col("a").alias("to"), "weight"))).alias("w")).select("w.*")
    ways = write_parquet(ways, f"{out}/ways")
    degrees = write_parquet(ways.groupBy("kind", "host").agg(F.sum("weight").alias("all")), f"{out}/degrees")
    ways = write_parquet(ways.join(degrees, ["kind", "host"]).select(
        "kind", "host", "to", (F.col("weight") / F.col("all")).alias("share")), f"{out}/shares")
    seeds = write_parquet(seeds.groupBy("kind", "host").agg(F.sum("weight").alias("rank")), f"{out}/seeds")
    total = seeds.agg(F.sum("rank")).first()[0]
    seeds = seeds.withColumn("rank", F.col("rank") / F.lit(total or 1.0))
    ranks, restart = seeds, seeds.withColumn("rank", F.col("rank") * (1 - damping))
    stored = seeds
    for step in count(1):
        moved = ranks.join(ways, ["kind", "host"]).select(
            "kind", F.col("to").alias("host"), (F.col("rank") * F.col("share") * damping).alias("rank"))
        ranks = moved.union(restart).groupBy("kind", "host").agg(F.sum("rank").alias("rank"))
        if step % STORE_EVERY == 0:
            ranks = write_parquet(ranks, f"{out}/{step}")
            both = ranks.select("kind", "host", "rank", F.lit(1).alias("new")).union(
                stored.select("kind", "host", -F.col("rank"), F.lit(-1)))
            change = both.groupBy("kind", "host").agg(F.sum("rank").alias("rank"), F.sum("new").alias("new")).agg(
                F.coalesce(F.sum(F.abs("rank")), F.lit(0.0)).alias("moved"), F.coalesce(F.max("new"), F.lit(0)).alias("new")).first()
            if change["moved"] <= settled and change["new"] <= 0:
                return ranks
            stored = ranks


def judge_pages(pages: DataFrame, allow: list[str], block: list[str], tolerance: float = 1.0) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url, html).

    Returns page_id, host, path, rule (the longest that fits, or null), verdict
    (allow or block), and the host's trust and distrust. Without a rule a page
    is blocked if its host's distrust exceeds ``tolerance`` times its trust, so
    unknown hosts, null urls and urls without a host are allowed. Repeated rows
    are judged alike; an empty table gives no rows; other columns are ignored.
    """
    verdicts = dict.fromkeys(allow, "allow") | dict.fromkeys(block, "block")
    out = run_folder(pages.sparkSession, "page_verdicts")
    url = F.col("url")
    named = pages.select("page_id", host_of(url).alias("host"), path_of(url).alias("path"), "html")
    ruled = named.withColumn("rule", matching_rule(F.col("host"), F.col("path"), verdicts))
    by_rule = F.lit(None).cast("string")
    for rule, verdict in verdicts.items():
        by_rule = F.when(F.col("rule") == rule, verdict).otherwise(by_rule)
    judged = write_parquet(ruled.select("page_id", "host", "path", "rule", by_rule.alias("by_rule")), f"{out}/ruled")
    seeds = judged.filter("by_rule is not null and host != ''").groupBy(
        F.when(F.col("by_rule") == "allow", "trust").otherwise("distrust").alias("kind"), "host").agg(
        F.count("*").cast("double").alias("weight"))
    ranks = propagate(host_links(named), seeds)
    held = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("rank"))), F.lit(0.0)).alias(kind)
    scores = write_parquet(ranks.groupBy("host").agg(held("trust"), held("distrust")), f"{out}/scores")
    trust, distrust = (F.coalesce(c, F.lit(0.0)) for c in ("trust", "distrust"))
    return judged.join(scores, "host", "left").select(
        "page_id", "host", "path", "rule",
        F.coalesce("by_rule", F.when(distrust > trust * tolerance, "block").otherwise("allow")).alias("verdict"),
        trust.alias("trust"), distrust.alias("distrust"))
