"""Classical additive decomposition of row-indexed series.

``x = trend + seasonal + resid``. The trend is a centred moving average over
one period; the seasonal part is the mean detrended value of each phase of the
period, centred to sum to zero; the residual is what remains. Phases count
rows, not calendar days.

Every step is a window over the series keys, or over the keys and the phase.
A hash partitioning on the keys already clusters each (keys, phase) group, so
the whole decomposition runs after one shuffle of the input, and no branch of
the plan is computed twice. Moving sums are differences of a running sum,
which costs two row offsets per row instead of a frame as wide as the period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.operators.series import ordered


def seasonal_decompose(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value: str,
    period: int = 365,
    smooth: int = 30,
) -> DataFrame:
    """Trend, seasonal and residual parts of ``value`` for series with at least two periods.

    For an odd period p the trend is the plain mean over rows t-h..t+h with
    h = (p-1)/2; for an even period it spans p+1 rows with both ends at half
    weight. The trend (and so the residual) is null for the first and last h
    rows. Also returns the trailing ``smooth``-row mean shown beside the parts,
    null before row ``smooth``.
    """
    rows = df.filter(F.col(value).isNotNull()).select(*keys, time_col, value)
    w = ordered(keys, time_col)
    series = Window.partitionBy(*keys)
    x = F.col(value).cast("double")
    rows = rows.select(
        *keys, time_col, value,
        F.row_number().over(w).alias("_t"),
        F.count(F.lit(1)).over(series).alias("_n"),
        F.sum(x).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_s"),
    ).filter(F.col("_n") >= 2 * period)

    def window_sum(before: int, after: int) -> F.Column:
        # Sum of rows t-before .. t+after; rows before the first count as 0.
        upto = F.lead("_s", after).over(w) if after else F.col("_s")
        return upto - F.lag("_s", before + 1, 0.0).over(w)

    h = period // 2
    if period % 2 == 1:
        level = window_sum(h, h) / F.lit(float(period))
    else:
        ends = F.lag(value, h).over(w) + F.lead(value, h).over(w)
        level = (window_sum(h, h) - F.lit(0.5) * ends) / F.lit(float(period))
    inside = (F.col("_t") > h) & (F.col("_t") <= F.col("_n") - h)
    moving = F.when(F.col("_t") >= smooth, window_sum(smooth - 1, 0) / F.lit(float(smooth)))
    rows = rows.select(
        *keys, time_col, value, F.when(inside, level).alias("trend"),
        ((F.col("_t") - 1) % period).alias("_phase"), moving.alias(f"ma{smooth}"),
    )
    by_phase = Window.partitionBy(*keys, "_phase")
    rows = rows.withColumn("_pm", F.avg(F.col(value) - F.col("trend")).over(by_phase))
    # Each phase counts once in the centring mean: take its value on one row.
    first_of_phase = F.row_number().over(by_phase.orderBy(time_col)) == 1
    rows = rows.withColumn("_first", first_of_phase)
    centre = F.avg(F.when(F.col("_first"), F.col("_pm"))).over(series)
    return rows.withColumn("seasonal", F.col("_pm") - centre).select(
        *keys, time_col, value, "trend", "seasonal",
        (F.col(value) - F.col("trend") - F.col("seasonal")).alias("resid"),
        f"ma{smooth}",
    )
