"""Daily price and arrival feeds: cleaning, joining and daily series features."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropcast.functions import calendar as cal
from cropcast.functions.stats import pair_count, pearson
from cropcast.operators.dedupe import latest_per_key
from cropcast.operators.series import ordered, trailing_mean_strict

PRICE_SERIES = ("market", "item", "grade")
ARRIVAL_KEYS = ("market", "item")

PRICE_VALUES = ("unit", "price", "price_prev_day", "price_prev_year", "price_id")
ARRIVAL_VALUES = ("volume", "volume_prev_day", "volume_prev_year", "arrival_id")


def clean_daily_prices(raw: DataFrame) -> DataFrame:
    """One quote per series and day: the latest loaded, then the largest id.

    Copies of a record share ``price_id`` and are identical, so they collapse
    with it. Values pass through untouched: null and zero prices stay, unit
    text is not normalised.
    """
    return latest_per_key(
        raw, [*PRICE_SERIES, "d"], ["loaded_at", "price_id"], list(PRICE_VALUES)
    )


def clean_daily_arrivals(raw: DataFrame) -> DataFrame:
    """One arrival row per market, item and day: the latest loaded, then the largest id."""
    return latest_per_key(
        raw, [*ARRIVAL_KEYS, "d"], ["loaded_at", "arrival_id"], list(ARRIVAL_VALUES)
    )


def price_volume_join(prices: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Clean prices beside the same market's, item's and day's arrivals.

    Inner join: days missing on either side drop out. Every grade of a market
    and item gets the same arrival values. Measures are prefixed so the two
    sides' previous-day and previous-year columns do not collide.
    """
    p = prices.select(
        *PRICE_SERIES, "d", "unit",
        F.col("price").alias("price_avg"),
        "price_prev_day", "price_prev_year",
    )
    a = arrivals.select(
        *ARRIVAL_KEYS, "d",
        F.col("volume").alias("volume_total"),
        "volume_prev_day", "volume_prev_year",
    )
    return p.join(a, [*ARRIVAL_KEYS, "d"], "inner").select(
        *PRICE_SERIES, "d", "unit", "price_avg", "price_prev_day", "price_prev_year",
        "volume_total", "volume_prev_day", "volume_prev_year",
    )


def daily_price_lags(prices: DataFrame, keys: Sequence[str] = PRICE_SERIES) -> DataFrame:
    """Price 1 and 7 rows earlier and 7 rows later within each series."""
    w = ordered(keys, "d")
    return prices.select(
        *keys, "d", "price",
        F.lag("price", 1).over(w).alias("lag_1"),
        F.lag("price", 7).over(w).alias("lag_7"),
        F.lead("price", 7).over(w).alias("target_7"),
    )


def daily_moving_averages(prices: DataFrame, keys: Sequence[str] = PRICE_SERIES) -> DataFrame:
    """Trailing 7- and 30-row means, null unless every row of the frame is priced."""
    w = ordered(keys, "d")
    return prices.select(
        *keys, "d", "price",
        trailing_mean_strict("price", w, 7).alias("ma7"),
        trailing_mean_strict("price", w, 30).alias("ma30"),
    )


def price_volume_correlation(joined: DataFrame, keys: Sequence[str] = PRICE_SERIES) -> DataFrame:
    """Pearson r of price and volume per series over days with both present."""
    return joined.groupBy(*keys).agg(
        pearson("price_avg", "volume_total").alias("corr"),
        pair_count("price_avg", "volume_total").alias("n_pairs"),
    )


def price_volume_lag_correlation(
    joined: DataFrame,
    lags: Sequence[int] = tuple(range(-7, 8)),
    keys: Sequence[str] = PRICE_SERIES,
) -> DataFrame:
    """Price of row t against volume of row t-k for each lag k, per series.

    Positive k pairs price with earlier volume. The shifted volumes are built
    as one array per row, exploded, and reduced by one partial aggregate.
    """
    w = ordered(keys, "d")
    shifted = F.array(*[
        F.struct(F.lit(k).alias("lag"), F.lag("volume_total", k).over(w).alias("v"))
        for k in lags
    ])
    pairs = (
        joined.select(*keys, "price_avg", shifted.alias("_shifted"))
        .select(*keys, "price_avg", F.explode("_shifted").alias("p"))
        .select(*keys, "price_avg", "p.lag", "p.v")
    )
    return (
        pairs.groupBy(*keys, "lag")
        .agg(pearson("price_avg", "v").alias("corr"), pair_count("price_avg", "v").alias("n_pairs"))
        .select(*keys, "lag", "corr", F.abs("corr").alias("abs_corr"), "n_pairs")
    )


def most_negative_lag(lag_corr: DataFrame, keys: Sequence[str] = PRICE_SERIES) -> DataFrame:
    """The lag with the lowest signed correlation per series; the smaller lag wins ties."""
    return (
        lag_corr.filter(F.col("corr").isNotNull())
        .groupBy(*keys)
        .agg(F.min_by(F.struct("lag", "corr"), F.struct("corr", "lag")).alias("_b"))
        .select(*keys, F.col("_b.lag").alias("best_lag"), F.col("_b.corr").alias("corr"))
    )


def coverage_profile(
    prices: DataFrame,
    test_start: str = "2025-01-01",
    test_end: str = "2025-12-31",
    keys: Sequence[str] = PRICE_SERIES,
) -> DataFrame:
    """Rows, priced rows and date span per series: overall, before the test year, in it.

    One pass computes all three splits as conditional aggregates; the splits
    are then stacked into rows.
    """
    d = F.col("d")
    splits = {
        "all": F.lit(True),
        "train": d < F.lit(test_start).cast("date"),
        "test": d.between(F.lit(test_start).cast("date"), F.lit(test_end).cast("date")),
    }
    aggs = []
    for name, cond in splits.items():
        aggs += [
            F.count_if(cond).alias(f"{name}_rows"),
            F.count_if(cond & F.col("price").isNotNull()).alias(f"{name}_priced"),
            F.min(F.when(cond, d)).alias(f"{name}_first"),
            F.max(F.when(cond, d)).alias(f"{name}_last"),
        ]
    wide = prices.groupBy(*keys).agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(
            F.lit(name).alias("split"),
            F.col(f"{name}_rows").alias("n_rows"),
            F.col(f"{name}_priced").alias("n_priced"),
            F.col(f"{name}_first").alias("first_d"),
            F.col(f"{name}_last").alias("last_d"),
        )
        for name in splits
    ]))
    return wide.select(*keys, stacked.alias("s")).select(*keys, "s.*")


def daily_forecast_features(joined: DataFrame, keys: Sequence[str] = PRICE_SERIES, target_date: bool = False) -> DataFrame:
    """Seven-rows-ahead target and nine features per day; incomplete rows dropped.

    ``target_date`` adds the target's date as ``target_d``.
    """
    w = ordered(keys, "d")
    dated = [F.lead("d", 7).over(w).alias("target_d")] if target_date else []
    out = joined.select(
        *keys, "d",
        F.lead("price_avg", 7).over(w).alias("target"),
        F.month("d").alias("mon"),
        cal.weekday_monday0("d").alias("weekday"),
        F.col("price_avg").alias("price"),
        F.lag("price_avg", 1).over(w).alias("lag_1"),
        F.lag("price_avg", 7).over(w).alias("lag_7"),
        F.col("volume_total").alias("volume"),
        trailing_mean_strict("volume_total", w, 7).alias("volume_ma7"),
        trailing_mean_strict("price_avg", w, 7).alias("price_ma7"),
        trailing_mean_strict("price_avg", w, 30).alias("price_ma30"),
        *dated,
    )
    return out.na.drop()


DAILY_FEATURES = (
    "mon", "weekday", "price", "lag_1", "lag_7", "volume", "volume_ma7", "price_ma7",
    "price_ma30",
)
