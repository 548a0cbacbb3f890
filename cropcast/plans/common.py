"""Shared plumbing of the query-level jobs.

A job reads feeds from one folder, writes its outputs under a new run folder
of the shared root (see :mod:`cropcast.session`) and logs the figures it is
asked to report.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from cropcast.session import run_folder
from cropcast.sources.sinks import write_csv_with_bom, write_parquet
from cropcast.sources.tables import read_table

log = logging.getLogger("cropcast")


class Job:
    """One run of a named job over the feeds in ``root``."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root
        self.name = name
        self._out: str | None = None
        self.reported: dict[str, object] = {}

    @property
    def out(self) -> str:
        if self._out is None:
            self._out = run_folder(self.spark, self.name)
        return self._out

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def write(self, df: DataFrame, part: str, partition_by: Sequence[str] | None = None) -> DataFrame:
        return write_parquet(df, f"{self.out}/{part}", partition_by)

    def write_csv(self, df: DataFrame, part: str) -> str:
        path = f"{self.out}/{part}"
        write_csv_with_bom(df, path)
        return path

    def report(self, **figures: object) -> None:
        """Log figures of this run, keep them on the job, and store them beside its output.

        Each call adds one JSON line under ``<run folder>/report/``.
        """
        self.reported.update(figures)
        line = json.dumps(figures, default=str, ensure_ascii=False)
        log.info("%s: %s", self.name, line)
        self.spark.createDataFrame([(line,)], "report string").coalesce(1).write.mode("append").text(
            f"{self.out}/report")


def reference_sql(name: str) -> str:
    """SQL that states what query ``name`` returns, over tables registered by name."""
    return resources.files("cropcast.plans").joinpath(f"sql/{name}.sql").read_text("utf-8")
