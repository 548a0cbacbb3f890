"""Row-based window features over keyed, time-ordered series.

Every frame counts rows, not calendar days, and gaps are not filled: a lag of
7 is the seventh earlier row that exists. Windows are always partitioned by the
series keys, so Spark spreads series over tasks; a series is bounded by its
calendar (one row per day or dekad), which bounds the rows one task sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def ordered(keys: Sequence[str], order: str | Sequence[str]) -> WindowSpec:
    order_cols = [order] if isinstance(order, str) else list(order)
    return Window.partitionBy(*keys).orderBy(*order_cols)


def trailing_mean_strict(value: str, w: WindowSpec, n: int) -> Column:
    """Mean of the current and ``n-1`` earlier rows; null unless all ``n`` are present."""
    frame = w.rowsBetween(-(n - 1), 0)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def prior_mean(value: str, w: WindowSpec, n: int) -> Column:
    """Mean of the non-null values among the ``n`` rows before the current one."""
    return F.avg(value).over(w.rowsBetween(-n, -1))


def prior_mean_strict(value: str, w: WindowSpec, n: int) -> Column:
    """Mean of the ``n`` rows before the current one; null unless all are present."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(value).over(frame) == n, F.avg(value).over(frame))


def trailing_sum(value: str, w: WindowSpec, n: int) -> Column:
    """Sum over the current and up to ``n-1`` earlier rows (fewer at the start)."""
    return F.sum(value).over(w.rowsBetween(-(n - 1), 0))


def with_carried_change(
    df: DataFrame, keys: Sequence[str], order: str, value: str, out: str = "change"
) -> DataFrame:
    """Relative change of the last known value from the previous row's.

    ``f`` is the last non-null value at or before each row; the change is
    ``f / f_prev - 1``, null on the first row, when either is null, or when
    ``f_prev`` is 0.
    """
    w = ordered(keys, order)
    carried = "_carried"
    return (
        df.withColumn(carried, F.last(value, ignorenulls=True).over(
            w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn(out, F.try_divide(F.col(carried), F.lag(carried, 1).over(w)) - F.lit(1.0))
        .drop(carried)
    )
