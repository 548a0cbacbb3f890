"""Invariants that must hold whatever the data: series independence, partitioning,
no look-ahead, shares and decomposition parts; and frames against pandas."""

import datetime as dt
import math

import pandas as pd
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cropcast.operators import dekads as dk
from cropcast.operators import market as mk
from cropcast.operators import regional as rg
from cropcast.operators.decompose import seasonal_decompose
from cropcast.operators.series import ordered, prior_mean, prior_mean_strict, trailing_mean_strict

SERIES = list(mk.PRICE_SERIES)


def table(spark, data_dir, name, sf="sf0.01"):
    return spark.read.parquet(f"{data_dir}/{sf}/{name}.parquet")


def rows_of(df, key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(x, y, key):
    rx, ry = rows_of(x, key), rows_of(y, key)
    assert rx.keys() == ry.keys() and rx
    for k in rx:
        assert all(same(rx[k][c], ry[k][c]) for c in rx[k]), k


def daily_outputs(clean):
    return {
        "lags": mk.daily_price_lags(clean),
        "moving": mk.daily_moving_averages(clean),
        "decomposed": seasonal_decompose(clean, SERIES, "d", "price", period=365, smooth=30),
    }


def test_adding_a_series_leaves_the_others_unchanged(spark, data_dir):
    clean = mk.clean_daily_prices(table(spark, data_dir, "price_daily"))
    # A made-up extra series: the same days under another grade, other prices.
    extra = clean.withColumn("grade", F.lit("made-up grade")).withColumn(
        "price", F.col("price") * 1.5 + F.dayofmonth("d"))
    alone, together = daily_outputs(clean), daily_outputs(clean.unionByName(extra))
    for name in alone:
        kept = together[name].filter(F.col("grade") != "made-up grade")
        assert_same_rows(alone[name], kept, [*SERIES, "d"])


def test_repartitioning_changes_nothing(spark, data_dir):
    clean = mk.clean_daily_prices(table(spark, data_dir, "price_daily"))
    spread, single = daily_outputs(clean.repartition(7, "d")), daily_outputs(clean.coalesce(1))
    for name in spread:
        assert_same_rows(spread[name], single[name], [*SERIES, "d"])
    quotes, _bad = dk.quote_dates(table(spark, data_dir, "dekad_quotes"))
    a = dk.dekad_price_features(dk.dekad_series(quotes.repartition(5, "dekad_label")))
    b = dk.dekad_price_features(dk.dekad_series(quotes.coalesce(1)))
    assert_same_rows(a, b, [*dk.DEKAD_SERIES, "dekad_label"])


def test_future_rows_change_no_past_feature(spark, data_dir):
    cut = dt.date(2024, 6, 1)
    prices = mk.clean_daily_prices(table(spark, data_dir, "price_daily"))
    arrivals = mk.clean_daily_arrivals(table(spark, data_dir, "arrival_daily"))
    later = F.col("d") >= F.lit(cut)
    changed_prices = prices.withColumn("price", F.when(later, F.col("price") * 3 + 1).otherwise(F.col("price")))
    changed_arrivals = arrivals.withColumn(
        "volume", F.when(later, F.col("volume") * 5 + 2).otherwise(F.col("volume")))
    before = mk.daily_forecast_features(mk.price_volume_join(prices, arrivals))
    after = mk.daily_forecast_features(mk.price_volume_join(changed_prices, changed_arrivals))
    past = [c for c in before.columns if c != "target"]
    assert_same_rows(before.filter(~later).select(*past), after.filter(~later).select(*past), [*SERIES, "d"])

    quotes, _bad = dk.quote_dates(table(spark, data_dir, "dekad_quotes"))
    q_later = F.col("anchor_d") >= F.lit(cut)
    changed_quotes = quotes.withColumn("price", F.when(q_later, F.col("price") * 3 + 1).otherwise(F.col("price")))
    f_before = dk.dekad_price_features(dk.dekad_series(quotes))
    f_after = dk.dekad_price_features(dk.dekad_series(changed_quotes))
    f_past = [c for c in f_before.columns if c != "target"]
    key = [*dk.DEKAD_SERIES, "dekad_label"]
    assert_same_rows(f_before.filter(~q_later).select(*f_past), f_after.filter(~q_later).select(*f_past), key)


def test_shares_sum_to_one(spark, data_dir):
    shares = rg.production_share(rg.production_long(table(spark, data_dir, "crop_output")), 2024)
    sums = shares.groupBy("season").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    monthly = rg.area_month_share(rg.monthly_area_volume(table(spark, data_dir, "origin_trades")))
    per_month = monthly.filter(F.col("share").isNotNull()).groupBy("mon").agg(F.sum("share").alias("s")).collect()
    assert per_month and all(abs(r["s"] - 1.0) < 1e-9 for r in per_month)


def test_decomposition_parts_add_up(spark, data_dir):
    clean = mk.clean_daily_prices(table(spark, data_dir, "price_daily"))
    parts = seasonal_decompose(clean, SERIES, "d", "price", period=365, smooth=30)
    full = parts.filter(F.col("trend").isNotNull())
    assert full.count() > 0
    gap = full.select(F.max(F.abs(F.col("trend") + F.col("seasonal") + F.col("resid") - F.col("price")))).first()[0]
    assert gap < 1e-6
    # The seasonal part is centred: its phase values average to zero.
    phases = full.select(*SERIES, "seasonal", ((F.row_number().over(ordered(SERIES, "d")) - 1) % 365).alias("p"))
    centre = phases.groupBy(*SERIES, "p").agg(F.first("seasonal").alias("s")).groupBy(*SERIES).agg(
        F.avg("s").alias("c")).collect()
    assert all(abs(r["c"]) < 1e-6 for r in centre)


prices = st.lists(st.one_of(st.none(), st.floats(-1000, 1000, allow_nan=False)), min_size=1, max_size=40)


def pandas_value(x):
    return None if x is None or (isinstance(x, float) and math.isnan(x)) else float(x)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(values=prices, n=st.integers(1, 8))
def test_frames_equal_pandas_rolling(spark, values, n):
    start = dt.date(2024, 1, 1)
    rows = [("s", start + dt.timedelta(days=k), v) for k, v in enumerate(values)]
    df = spark.createDataFrame(rows, "k string, d date, price double")
    w = ordered(["k"], "d")
    got = df.select(
        "d", trailing_mean_strict("price", w, n).alias("trailing"),
        prior_mean("price", w, n).alias("prior"), prior_mean_strict("price", w, n).alias("prior_strict"),
    ).orderBy("d").collect()
    s = pd.Series([float("nan") if v is None else v for v in values])
    want = {
        "trailing": s.rolling(n).mean(),
        "prior": s.shift(1).rolling(n, min_periods=1).mean(),
        "prior_strict": s.shift(1).rolling(n).mean(),
    }
    for col, series in want.items():
        for k, r in enumerate(got):
            expected = pandas_value(series.iloc[k])
            assert (r[col] is None) == (expected is None), (col, k)
            if expected is not None:
                assert r[col] == pytest.approx(expected, rel=1e-9, abs=1e-9)
