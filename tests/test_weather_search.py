"""The search for weather windows and lags deals its work out by the number of quotes."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropcast.operators import correlation as co


@pytest.fixture
def tables(spark, monkeypatch):
    monkeypatch.setattr(co, "QUOTES_PER_TASK", 12)
    days = [dt.date(2020, m, 5) for m in range(1, 13)]  # made-up quotes and weather
    quotes = [(f"m{s}", "배추", str(d), d, float((s + 1) * d.month)) for s in range(12) for d in days]
    bank = [("해남", str(d), "rain", n, float(d.month * n)) for d in days for n in (1, 2)]
    return (spark.createDataFrame(quotes, "market string, item string, dekad_label string, anchor_d date, price double"),
            spark.createDataFrame(bank, "station string, dekad_label string, variable string, n int, value double"))


STATIONS = {m: "해남" for m in range(1, 13)}


def test_pairs_of_many_series_are_made_by_many_tasks(tables):
    pairs = co.lagged_weather(*tables, STATIONS, lags=(0, 1))
    held = pairs.groupBy(F.spark_partition_id().alias("task")).agg(F.count_distinct("market").alias("n")).collect()
    assert len(held) > 4
    assert sum(r.n for r in held) == 12
    assert pairs.count() == 12 * 12 * 2 * 2


def test_a_series_is_correlated_where_its_pairs_are_made(tables):
    grid = co.window_lag_grid(*tables, STATIONS, lags=(0, 1))
    assert grid.select(F.spark_partition_id()).distinct().count() > 4
    assert {(r.n_pairs, round(r["corr"], 9)) for r in grid.collect()} == {(12, 1.0), (11, 1.0)}
