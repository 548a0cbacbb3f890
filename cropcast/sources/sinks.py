"""Writing job results.

A written table is read back and returned, so what downstream steps see is
exactly what was stored, and the lineage to the raw feeds is cut: a lost
executor re-reads the stored files instead of recomputing the whole plan.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BOM = "\ufeff"


def write_parquet(
    df: DataFrame, path: str, partition_by: Sequence[str] | None = None
) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (a new folder) and return the stored table."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_csv_with_bom(df: DataFrame, path: str) -> None:
    """Write a headed UTF-8 CSV whose every part file starts with a byte-order mark.

    The mark is carried as the first character of the first column name, so
    each part's header line begins with it.
    """
    first = df.columns[0]
    marked = df.withColumnRenamed(first, BOM + first)
    marked.write.mode("errorifexists").option("header", True).option("encoding", "UTF-8").csv(path)


def write_named_csv(df: DataFrame, folder: str, encoding: str = "UTF-8", bom: bool = False) -> None:
    """Write one headed CSV file in ``folder`` for each value of column ``file``, which names it.

    The other columns are stored in their order. Text is quoted where it has
    to be, so any reader gets it back as it was; an empty text is ``""`` and a
    null nothing. The rows of one file are written by one task.
    """
    spark = df.sparkSession
    if encoding.upper() in ("CP949", "MS949"):
        spark.conf.set("spark.sql.legacy.javaCharsets", "true")
        encoding = "MS949"
    columns = [c for c in df.columns if c != "file"]
    # names in hex, as folder names can't hold every character
    keyed = df.select(F.hex("file").alias("_name"), *columns)
    if bom:
        keyed = keyed.withColumnRenamed(columns[0], BOM + columns[0])
    staged = f"{folder}/_staged-{uuid.uuid4().hex}"
    keyed.repartition("_name").write.partitionBy("_name").options(
        header=True, encoding=encoding, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(staged)
    path = spark._jvm.org.apache.hadoop.fs.Path
    store = path(staged).getFileSystem(spark._jsc.hadoopConfiguration())
    for held in store.listStatus(path(staged)):
        if held.isDirectory():
            name = bytes.fromhex(held.getPath().getName().partition("=")[2]).decode()
            for part in store.listStatus(held.getPath()):
                if not store.rename(part.getPath(), path(path(folder), name)):
                    raise FileExistsError(f"{folder}/{name}")
    store.delete(path(staged), True)


def read_csv_with_bom(spark, path: str, schema) -> DataFrame:
    """Read a headed CSV written with or without a byte-order mark."""
    df = spark.read.option("header", True).schema(schema).csv(path)
    return df.select(*[F.col(c) for c in df.columns])
