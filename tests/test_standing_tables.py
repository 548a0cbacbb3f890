"""Tables that outlive a run: versions, streams that resume, trade loads and stored models."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from cropcast.functions import calendar as cal
from cropcast.functions.stats import printed_number, trimmed
from cropcast.plans import  trades, weather
from cropcast.plans.common import Job
from cropcast.sources.tables import SCHEMAS


def test_trade_loads_continue_one_table(spark, scratch):
    def load(name, *rows):
        made = [(i, dt.date(2024, 1, 1), "m", "i", "p", "c", "g", volume, dt.datetime(2024, 1, day)) for i, volume, day in rows]
        spark.createDataFrame(made, SCHEMAS["origin_trades"]).write.parquet(f"{scratch}/{name}/origin_trades.parquet")
        current = trades.trade_latest_version(spark, f"{scratch}/{name}", f"{scratch}/current")
        return sorted((r.trade_id, r.volume) for r in current.collect())

    assert load("first", (1, 10.0, 5), (2, 20.0, 5)) == [(1, 10.0), (2, 20.0)]
    assert load("second", (1, 11.0, 6), (2, 19.0, 4), (3, 30.0, 6), (3, 30.0, 6)) == [(1, 11.0), (2, 20.0), (3, 30.0)]


def test_texts_are_read_strictly(spark):
    texts = {"1,234.5": 1234.5, "\t7 ": 7.0, "12d": 0.0, "0x10p1": 0.0, "nan": 0.0, "-": 0.0, "1e3": 1000.0}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.n for r in df.select("t", printed_number("t").alias("n")).collect()} == texts
    one = spark.range(1).select(
        cal.label_is_well_formed(F.lit("202501상순\n")), cal.compact_date(F.lit("20250101\n")), trimmed(F.lit("\t해남 \n"))).first()
    assert tuple(one) == (False, None, "해남")


def test_only_routed_stations_are_read(spark, data_dir):
    plan = weather.routed_rollup(Job(spark, f"{data_dir}/sf0.001", "plan"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "In(station" in plan
