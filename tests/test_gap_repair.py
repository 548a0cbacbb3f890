"""Estimates of missing weather from the other stations."""

import datetime as dt

from pyspark.sql import functions as F

from cropcast.operators.weather import estimate_from_other_stations


def temperatures(spark, *rows):
    made = [(station, dt.date(2024, month, day), value, None, None) for station, month, day, value in rows]
    return spark.createDataFrame(made, "station string, d date, temp_avg double, sunshine double, radiation double")


def estimates(obs):
    return {(r.station, r.d.month, r.d.day): tuple(r.temp_avg) for r in estimate_from_other_stations(obs).collect()}


def test_estimates_follow_the_others_from_the_own_norm(spark):
    rows = [("a", 1, 1, 0.0), ("a", 1, 2, 4.0), ("a", 1, 3, 2.0), ("b ", 1, 1, 10.0), ("b", 1, 1, 10.0), ("b", 1, 3, 12.0), ("c", 2, 1, None)]
    got = estimates(temperatures(spark, *rows))
    assert got["b", 1, 2] == (None, 11.0 + 2.0, 1)  # no row at all
    assert got["a", 1, 2] == (4.0, 1.0, 0)  # its own value has no part in it
    assert got["a", 1, 1] == (0.0, 3.0 - 1.0, 1)
    assert got["c", 2, 1] == (None, None, 0)
    assert len(got) == 7


def test_a_warmer_station_raises_its_own_estimates_alone(spark):
    rows = [(s, 1, day, float(day * k % 7)) for k, s in enumerate("abc", 2) for day in range(1, 20) if (day + k) % 4]
    obs = temperatures(spark, *rows)
    warmer = obs.withColumn("temp_avg", F.col("temp_avg") + F.when(F.col("station") == "b", 5.0).otherwise(0.0))
    before, after = estimates(obs), estimates(warmer)
    assert before and all(abs(after[k][1] - before[k][1] - (5.0 if k[0] == "b" else 0.0)) < 1e-9 for k in before)
    assert estimates(temperatures(spark)) == {}
