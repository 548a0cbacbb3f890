"""A key holding a third of all rows still reduces exactly, combined before the shuffle."""

import datetime as dt
from cropcast.operators import weather as wx

TS = dt.datetime


def test_hot_station_dekad_rolls_up_exactly(spark):
    # Made-up station rows: one dekad of one station repeated 2,000 times.
    rows = [("20240105", "r", "s", 1.0, 2.0, 0.0, 50.0, 1.0, 2.0, 3.0)] * 2000
    rows += [("20240106", "r", "s", 3.0, 4.0, 1.0, 70.0, None, 1.0, 1.0)] * 1000
    rows += [(f"2024{m:02d}15", "r", "t", 0.0, 0.0, 0.0, 0.0, 0.0, 0.0, 0.0) for m in range(1, 13)]
    schema = ("obs_date string, region string, station string, temp_avg double, temp_max double, "
              "temp_min double, humidity double, rain double, sunshine double, radiation double")
    valid, _bad = wx.split_station_dates(spark.createDataFrame(rows, schema).repartition(8))
    out = {(r["station"], r["dekad_label"]): r for r in wx.station_dekad_rollup(valid).collect()}
    hot = out[("s", "202401상순")]
    assert (hot["temp_avg"], hot["rain"], hot["sunshine"], hot["n_days"]) == (2.0, 1.0, 3.0, 2)
    assert len(out) == 13
