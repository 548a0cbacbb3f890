"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.session import run_folder
from cropcast.sources.sinks import write_parquet


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang the larger (or smaller) neighbours of each node on its smallest neighbour."""
    both = edges if not larger else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select(
        F.col("a").alias("node"), F.least("a", "least").alias("least"))
    met = both.join(least, F.col("a") == F.col("node"))
    moved = met.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")) if larger else (
        met.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")))
    return moved.filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Each node of ``edges`` (a, b) with the smallest node it is connected to: node, root.

    Alternates two steps that move edges towards the smallest node of their
    component until nothing changes. The edges never grow in number, minima are
    taken before the shuffle, and each round is stored, so a node with very
    many edges is no burden for one task and a lost executor costs one round.
    Edges from a node to itself and repeated edges are ignored.
    """
    out = run_folder(edges.sparkSession, "components")
    held = write_parquet(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                         .filter("a > b").distinct(), f"{out}/0")
    before, step = None, 0
    while True:
        now = held.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            break
        before, step = now, step + 1
        held = write_parquet(_star(_star(held, larger=True), larger=False), f"{out}/{step}")
    return held.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        held.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
