"""Tables in parts, of which a load replaces only those that it touches.

A load writes the new state of its parts to a folder of its own. Only when that
is complete are the parts entered in the table's list, which readers follow, so
a load that broke off is never read. Files of other parts stay as they are. A
table takes one load at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropcast.sources.snapshots import read_if_stored


@dataclass(frozen=True)
class Part:
    """Where a part's rows lie (None: it has no rows), the load that wrote them, and the mark left with them."""

    folder: str | None
    load: int
    mark: str | None


def current_parts(spark: SparkSession, path: str) -> dict[int, Part]:
    """The newest complete state of each part of the table at ``path``, one small entry each."""
    entries = read_if_stored(spark, f"{path}/parts")
    if entries is None:
        return {}
    newest = entries.groupBy("part").agg(F.max_by(F.struct("folder", "load", "mark"), "load").alias("p"))
    return {r["part"]: Part(*r["p"]) for r in newest.toLocalIterator()}


def read_parts(spark: SparkSession, path: str, schema: T.StructType | str, parts: Collection[int] | None = None) -> DataFrame:
    """The table's rows, or only those of ``parts``; no other files are read."""
    held = current_parts(spark, path)
    folders = sorted(f"{path}/{p.folder}" for number, p in held.items() if p.folder and (parts is None or number in parts))
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def write_parts(df: DataFrame, path: str, marks: Mapping[int, str | None]) -> None:
    """Replace the parts that ``marks`` names by the rows of ``df``, whose column ``part`` (a whole number) says where each belongs.

    A named part without rows is empty from then on. Each part is written by
    few tasks, and one that is large by several.
    """
    spark = df.sparkSession
    load = max((p.load for p in current_parts(spark, path).values()), default=-1) + 1
    folder = f"load-{load:012d}-{uuid.uuid4().hex[:8]}"
    df.hint("rebalance", F.col("part")).write.mode("errorifexists").partitionBy("part").parquet(f"{path}/{folder}")
    written = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{folder}")
    store = written.getFileSystem(spark._jsc.hadoopConfiguration())
    names = {status.getPath().getName() for status in store.listStatus(written)}
    unknown = {name for name in names if name.startswith("part=")} - {f"part={number}" for number in marks}
    if unknown:
        raise ValueError(f"rows of parts that the load doesn't name: {sorted(unknown)[:5]}")
    entries = [(number, f"{folder}/part={number}" if f"part={number}" in names else None, load, mark) for number, mark in marks.items()]
    spark.createDataFrame(entries, "part long, folder string, load long, mark string").coalesce(1).write.mode(
        "append").parquet(f"{path}/parts")
