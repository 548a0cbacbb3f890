"""Collapsing repeated deliveries and checking key uniqueness.

Picking the latest record per key is written as a ``max_by`` aggregate rather
than a ``row_number`` window: the aggregate combines map-side, so a key that
holds a large share of the rows is reduced before the shuffle instead of
being sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ValidationError(ValueError):
    """Input breaks a rule a job relies on; nothing is written."""


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """One row per ``keys``: the ``values`` of the row with the greatest ``order_by``.

    ``order_by`` is compared as a tuple, so later columns break ties of
    earlier ones. The result does not depend on row order.
    """
    record = F.struct(*[F.col(c) for c in values])
    rank = F.struct(*[F.col(c) for c in order_by])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(record, rank).alias("_rec"))
        .select(*keys, *[F.col(f"_rec.{c}").alias(c) for c in values])
    )


def conflicting_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys held by more than one distinct row, with that number of rows."""
    return (
        df.dropDuplicates()
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("n_distinct_rows"))
        .filter(F.col("n_distinct_rows") > 1)
    )


def require_unique(df: DataFrame, keys: Sequence[str], what: str) -> None:
    """Raise :class:`ValidationError` when two distinct rows share ``keys``."""
    bad = conflicting_keys(df, keys).limit(5).collect()
    if bad:
        sample = ", ".join(str(tuple(r[k] for k in keys)) for r in bad)
        raise ValidationError(f"{what}: distinct rows share a key, e.g. {sample}")
