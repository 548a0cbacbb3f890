"""Tables in parts: trades by range of ids, and correlations that new years are added to."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropcast.operators.correlation import correlations_by_year, pair_moments
from cropcast.plans import trades, weather
from cropcast.sources.parts import current_parts, read_parts, write_parts
from cropcast.sources.tables import SCHEMAS

from .reference import assert_same

SCHEMA = "id long, text string"


def test_a_load_replaces_its_parts_alone(spark, scratch):
    def load(rows, parts):
        write_parts(spark.createDataFrame(rows, SCHEMA + ", part long"), scratch, dict.fromkeys(parts))
        return sorted(tuple(r) for r in read_parts(spark, scratch, SCHEMA).collect())

    assert current_parts(spark, scratch) == {} and read_parts(spark, scratch, SCHEMA).count() == 0
    assert load([(1, "a", 0), (2, "b", 1), (3, None, -1)], [0, 1, -1]) == [(1, "a"), (2, "b"), (3, None)]
    before = current_parts(spark, scratch)
    assert load([(4, "c", 1)], [1]) == [(1, "a"), (3, None), (4, "c")]
    assert {p: current_parts(spark, scratch)[p] == before[p] for p in before} == {0: True, 1: False, -1: True}
    assert load([], [0]) == [(3, None), (4, "c")]
    assert [tuple(r) for r in read_parts(spark, scratch, SCHEMA, [1]).collect()] == [(4, "c")]
    with pytest.raises(ValueError, match="part=7"):
        load([(5, "d", 7)], [1])
    assert read_parts(spark, scratch, SCHEMA).count() == 2


def test_trade_load_leaves_other_ranges_alone(spark, scratch):
    size = trades.TRADE_IDS_PER_PART

    def load(name, *rows):
        made = [(i, dt.date(2024, 1, 1), "m", "i", None, None, None, volume, dt.datetime(2024, 1, day)) for i, volume, day in rows]
        spark.createDataFrame(made, SCHEMAS["origin_trades"]).write.parquet(f"{scratch}/{name}/origin_trades.parquet")
        current = trades.trade_latest_version(spark, f"{scratch}/{name}", f"{scratch}/current")
        return sorted((r.trade_id, r.volume) for r in current.collect())

    assert load("none") == []
    assert load("first", (1, 10.0, 5), (size, 20.0, 5), (-1, None, 5)) == [(-1, None), (1, 10.0), (size, 20.0)]
    before = current_parts(spark, f"{scratch}/current")
    assert load("second", (size, 21.0, 6), (size + 1, 5.0, 6)) == [(-1, None), (1, 10.0), (size, 21.0), (size + 1, 5.0)]
    after = current_parts(spark, f"{scratch}/current")
    assert [p for p in after if after[p] != before[p]] == [1]


def test_a_new_year_leaves_stored_years_alone(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    quotes, days = (spark.read.parquet(f"{source}/{t}.parquet") for t in ("dekad_quotes", "station_daily"))

    def run(name, last, **changes):
        kept = quotes.filter(F.substring("dekad_label", 1, 4) <= str(last)).withColumns(changes)
        kept.write.parquet(f"{scratch}/{name}/dekad_quotes.parquet")
        days.filter(F.substring("obs_date", 1, 4) <= str(last)).write.parquet(f"{scratch}/{name}/station_daily.parquet")
        return weather.weather_correlation_by_year(spark, f"{scratch}/{name}", f"{scratch}/table")

    until = run("before", 2023)
    until.write.parquet(f"{scratch}/until")
    before = current_parts(spark, f"{scratch}/table")
    assert sorted(before) == list(range(2019, 2024))
    full = run("after", 2025)
    after = current_parts(spark, f"{scratch}/table")
    assert {yr for yr in after if after[yr] != before.get(yr)} == {2024, 2025}
    assert_same(full.filter("yr <= 2023"), spark.read.parquet(f"{scratch}/until"))
    assert_same(full, weather.weather_correlation_by_year(spark, source, f"{scratch}/at-once"))
    newest = full.groupBy(*weather.CELL).agg(F.max_by("corr_to_date", "yr").alias("corr")).filter("corr IS NOT NULL")
    assert_same(newest, weather.weather_window_lag_grid(spark, source).select(*weather.CELL, "corr"))
    price = F.when(F.col("dekad_label") == "202205상순", 1.0).otherwise(F.col("price"))
    run("corrected", 2025, price=price)
    again = current_parts(spark, f"{scratch}/table")
    assert {yr for yr in again if again[yr] != after[yr]} == {2022, 2023, 2024, 2025}


def test_constant_sides_have_no_correlation(spark):
    rows = [(yr, 0.1, float(k)) for yr in (2020, 2021) for k in range(7)] + [(2022, 0.3, 1.0), (2023, None, 1.0)]
    pairs = spark.createDataFrame(rows, "yr int, y double, x double").withColumn("cell", F.lit(1)).repartition(5)
    got = correlations_by_year(pair_moments(pairs, ["cell", "yr"], "y", "x"), ["cell"]).orderBy("yr").collect()
    assert [(r.yr, r.corr_year, r.n_year, r.n_to_date) for r in got] == [(2020, None, 7, 7), (2021, None, 7, 14), (2022, None, 1, 15)]
    assert [r.corr_to_date is None for r in got] == [True, True, False]
