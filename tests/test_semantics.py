"""Hand-worked cases for the rules that give plausible wrong numbers when broken."""

import datetime as dt
import math

import numpy as np

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from cropcast.functions import areas, calendar as cal
from cropcast.functions.stats import pearson, printed_number
from cropcast.operators import dekads as dk
from cropcast.operators import evaluation as ev
from cropcast.operators import market as mk
from cropcast.operators import weather as wx
from cropcast.operators.correlation import calendar_lag_scan, window_lag_grid
from cropcast.operators.dedupe import ValidationError
from cropcast.operators.series import ordered, prior_mean, prior_mean_strict, trailing_mean_strict

D = dt.date


def test_dekad_edges(spark):
    days = [D(2024, 1, 10), D(2024, 1, 11), D(2024, 1, 20), D(2024, 1, 21), D(2024, 1, 31), D(2024, 2, 29)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = df.select(cal.dekad_index("d"), cal.dekad_label("d"), cal.anchor_date("d")).collect()
    assert [r[0] for r in got] == [1, 2, 2, 3, 3, 3]
    assert got[0][1] == "202401상순" and got[5][1] == "202402하순"
    assert got[5][2] == D(2024, 2, 25)


def test_labels_and_compact_dates(spark):
    df = spark.createDataFrame(
        [("202501하순",), ("202501xx",), ("202513상순",), ("2025-01상순",), (" 202501상순",)], "l string")
    got = df.select(cal.label_is_well_formed("l"), cal.label_anchor_date("l")).collect()
    assert got[0] == (True, D(2025, 1, 25))
    assert all(r == (False, None) for r in got[1:])
    dates = spark.createDataFrame([("20240229",), ("2024-02-29",), ("2023022",), ("20230229",)], "t string")
    assert [r[0] for r in dates.select(cal.compact_date("t")).collect()] == [D(2024, 2, 29), None, None, None]


def test_frames(spark):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([10, 20, 30, 40])], "k int, t int, x double")
    w = ordered(["k"], "t")
    got = df.select(
        trailing_mean_strict("x", w, 3), prior_mean("x", w, 3), prior_mean_strict("x", w, 3)
    ).orderBy(F.lit(1)).collect()
    assert [r[0] for r in got] == [None, None, 20.0, 30.0]
    assert [r[1] for r in got] == [None, 10.0, 15.0, 20.0]
    assert [r[2] for r in got] == [None, None, None, 20.0]


def test_change_carries_last_price(spark):
    prices = [1.0, None, 2.0, 0.0, 3.0]
    rows = [("m", "i", f"2024010{k}", D(2024, 1, 1) + dt.timedelta(days=10 * k), p, None, None)
            for k, p in enumerate(prices)]
    series = spark.createDataFrame(rows, ",".join(f"{c} {t}" for c, t in zip(
        dk.QUOTE_COLS, ["string", "string", "string", "date", "double", "double", "double"])))
    got = dk.price_change(series).orderBy("dekad_label").collect()
    assert [r["change"] for r in got] == [None, 0.0, 1.0, -1.0, None]
    assert [r["change_lag_1"] for r in got] == [None, None, 0.0, 1.0, -1.0]


def _day(station, d, **v):
    base = dict(obs_date=d.strftime("%Y%m%d"), region="r", station=station, temp_avg=None, temp_max=None,
                temp_min=None, humidity=None, rain=None, sunshine=None, radiation=None)
    base.update(v)
    return Row(**base)


def test_empty_dekad_sums_to_zero_means_stay_null(spark):
    raw = spark.createDataFrame([_day("s", D(2024, 1, 2)), _day("s", D(2024, 1, 3))],
                                schema=wx_schema(spark))
    valid, bad = wx.split_station_dates(raw)
    r = wx.station_dekad_rollup(valid).first()
    assert r["rain"] == 0.0 and r["temp_avg"] is None and r["n_days"] == 2 and bad.count() == 0


def wx_schema(spark):
    from cropcast.sources.tables import SCHEMAS
    return SCHEMAS["station_daily"]


def test_bank_sums_humidity_and_averages_temperature(spark):
    rollup = spark.createDataFrame(
        [("r", "s", "202401상순", D(2024, 1, 5), 1.0, 60.0), ("r", "s", "202401중순", D(2024, 1, 15), 3.0, 70.0)],
        "region string, station string, dekad_label string, anchor_d date, temp_avg double, humidity double")
    bank = wx.dekad_weather_bank(rollup, [2], ["temp_avg", "humidity"])
    got = {(r["dekad_label"], r["variable"]): r["value"] for r in bank.collect()}
    assert got[("202401중순", "humidity")] == 130.0
    assert got[("202401중순", "temp_avg")] == 2.0
    assert got[("202401상순", "humidity")] == 60.0


def _quotes(spark, rows):
    return spark.createDataFrame(rows, "market string, item string, dekad_label string, anchor_d date, "
                                       "price double, prev_year double, normal_price double")


def test_station_handover_and_missing_weather(spark):
    # Haenam always reports 1, Daegwallyeong 2; Haenam's late-May dekad is missing.
    labels = [("202405상순", D(2024, 5, 5)), ("202405중순", D(2024, 5, 15)), ("202405하순", D(2024, 5, 25)),
              ("202406상순", D(2024, 6, 5)), ("202406중순", D(2024, 6, 15))]
    rollup_rows = []
    for lab, a in labels:
        if lab != "202405하순":
            rollup_rows.append(("r", areas.HAENAM, lab, a, 1.0))
        rollup_rows.append(("r", areas.DAEGWALLYEONG, lab, a, 2.0))
    rollup = spark.createDataFrame(rollup_rows, "region string, station string, dekad_label string, "
                                                "anchor_d date, temp_avg double")
    quotes = _quotes(spark, [("m", "i", lab, a, 10.0 + k, 1.0, 1.0) for k, (lab, a) in enumerate(labels)])
    spliced = wx.seasonal_station_join(quotes, rollup, areas.TWO_STATION_MONTHS, ["temp_avg"])
    got = {r["dekad_label"]: (r["source_station"], r["temp_avg"]) for r in spliced.collect()}
    assert got["202405하순"] == (areas.HAENAM, None)
    assert got["202406상순"] == (areas.DAEGWALLYEONG, 2.0)
    assert spliced.count() == 5
    # Lag 1: early June takes Haenam's mid-May value; the missing dekad does not shift later rows.
    spec = {"temp_avg": (1, 1)}
    full = rollup.select("region", "station", "dekad_label", "anchor_d", *[
        F.lit(0.0).alias(v) for v in ("temp_max", "temp_min", "humidity", "rain", "sunshine", "radiation")],
        "temp_avg")
    wide = dk.weather_at_spec(full, spec)
    routed = quotes.withColumn("source_station", areas.station_for_month(F.month("anchor_d"), areas.TWO_STATION_MONTHS))
    lagged = routed.join(wide, ["source_station", "dekad_label"], "left").select(
        "dekad_label", F.lag("_bank_temp_avg", 1).over(ordered(["market", "item"], "anchor_d")).alias("wx"))
    got = {r["dekad_label"]: r["wx"] for r in lagged.collect()}
    assert got["202406상순"] is None and got["202406중순"] == 2.0 and got["202405하순"] == 1.0


def test_unused_null_is_filled_for_price_features_and_dropped_for_weather(spark):
    rows = []
    start = D(2020, 1, 5)
    for k in range(12):
        a = start + dt.timedelta(days=30 * k)
        lab = a.strftime("%Y%m") + "상순"
        rows.append(("m", "i", lab, a.replace(day=5), 100.0 + k, None if k == 6 else 50.0, 60.0))
    series = _quotes(spark, rows)
    feats = dk.dekad_price_features(series)
    row6 = feats.filter(F.col("price") == 106.0).first()
    assert row6 is not None and row6["prev_year"] == 106.0
    rollup = spark.createDataFrame(
        [("r", st, r[2], r[3], *([1.0] * 7)) for r in rows for st in (areas.HAENAM, areas.DAEGWALLYEONG)],
        "region string, station string, dekad_label string, anchor_d date, temp_avg double, temp_max double, "
        "temp_min double, humidity double, rain double, sunshine double, radiation double")
    wfeat = dk.dekad_weather_features(series, rollup, dk.uniform_spec(1, 0), areas.TWO_STATION_MONTHS)
    prices = [r["price"] for r in wfeat.orderBy("anchor_d").collect()]
    assert 106.0 not in prices
    after = wfeat.filter(F.col("price") == 107.0).first()
    assert after["lag_1"] == 105.0


def test_calendar_scan_threshold(spark):
    base = D(2024, 1, 1)
    n = 31
    prices = spark.createDataFrame([("m", "i", "g", base + dt.timedelta(days=k), float(k)) for k in range(n)],
                                   "market string, item string, grade string, d date, price double")
    weather = spark.createDataFrame([(areas.HAENAM, base + dt.timedelta(days=k), float(k % 5)) for k in range(n)],
                                    "station string, d date, temp_avg double")
    scan = calendar_lag_scan(prices, weather, areas.TWO_STATION_MONTHS, lags=[0, 1])
    assert [r["lag"] for r in scan.collect()] == [0]


def test_calendar_scan_matches_plain_pairs(spark):
    # Made-up daily prices that follow one station's temperature 3 days
    # earlier, with gaps, a second series, a station outside the routing and
    # a station-day reported twice with different values.
    base = D(2023, 1, 1)
    days = [base + dt.timedelta(days=k) for k in range(400) if k % 17 != 5]
    temp = {d: 10 + 8 * math.sin(k / 9.0) for k, d in enumerate(days)}
    prices = [("m", "i", g, d, 3.0 * temp.get(d - dt.timedelta(days=3), 0.0) + (k % 7) * (1 if g == "a" else -1))
              for g in ("a", "b") for k, d in enumerate(days)]
    stations = sorted(set(areas.THREE_STATION_MONTHS.values()))
    weather = [(st, d, temp[d] + i) for i, st in enumerate(stations) for d in days]
    weather += [("elsewhere", d, 1.0) for d in days[:50]]
    weather.append((stations[0], days[10], -4.0))
    p_df = spark.createDataFrame(prices, "market string, item string, grade string, d date, price double")
    w_df = spark.createDataFrame(weather, "station string, d date, temp_avg double")
    lags = list(range(0, 8))
    fanned = calendar_lag_scan(p_df, w_df, areas.THREE_STATION_MONTHS, lags=lags)
    pairs = {}
    for _, _, g, d, price in prices:
        st = areas.THREE_STATION_MONTHS[d.month]
        for lag in lags:
            pairs.setdefault((g, st, lag), []).extend(
                (price, t) for s, wd, t in weather if s == st and wd == d - dt.timedelta(days=lag))
    found = {(r["grade"], r["station"], r["lag"]): r for r in fanned.collect()}
    assert found.keys() == {k for k, p in pairs.items() if len(p) >= 31}
    for k, r in found.items():
        assert r["n_rows"] == len(pairs[k])
        assert abs(r["corr"] - np.corrcoef(*zip(*pairs[k]))[0, 1]) < 1e-9
    best = max((r for r in fanned.collect() if r["grade"] == "a"), key=lambda r: r["abs_corr"])
    assert best["lag"] == 3


def test_constant_series_has_null_correlation(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "y double, x double")
    assert df.select(pearson("y", "x")).first()[0] is None
    one = spark.createDataFrame([(1.0, 2.0)], "y double, x double")
    assert one.select(pearson("y", "x")).first()[0] is None


def test_dirty_numbers(spark):
    df = spark.createDataFrame([("1,234",), ("-",), ("",), ("nan",), (" 12 ",), ("inf",), (None,)], "t string")
    assert [r[0] for r in df.select(printed_number("t")).collect()] == [1234.0, 0, 0, 0, 12.0, 0, 0]


def test_origin_classification(spark):
    df = spark.createDataFrame([("전남 해남군",), ("평창군",), (None,), (" 춘천시 ",), ("해남 춘천",)], "c string")
    got = [r[0] for r in df.select(areas.classify_origin("c")).collect()]
    assert got == ["해남", "대관령", "기타", "춘천", "해남"]


def test_metrics(spark):
    fc = spark.createDataFrame([("s", "m", 100.0, 110.0), ("s", "m", 200.0, 180.0)],
                               "series string, model string, actual double, predicted double")
    r = ev.regression_metrics(fc, ["series"]).first()
    assert r["mae"] == pytest.approx(15.0)
    assert r["rmse"] == pytest.approx(15.811388, rel=1e-6)
    assert r["r2"] == pytest.approx(0.9)
    assert r["mape"] == pytest.approx(10.0)


def test_champion_rules(spark):
    m = spark.createDataFrame([("a", "p", 1.0), ("a", "c", 1.0), ("b", "p", 1.0), ("c", "c", 3.0), ("d", "p", 1.0),
                               ("d", "c", 2.0)], "s string, model string, mae double")
    got = {r["s"]: (r["champion"], r["other_mae"]) for r in ev.select_champion(m, ["s"], "p", "c").collect()}
    assert got == {"a": ("c", 1.0), "b": ("p", None), "c": ("c", None), "d": ("p", 2.0)}


def test_latest_record_wins_regardless_of_order(spark):
    ts = dt.datetime
    raw = spark.createDataFrame([
        (2, D(2024, 1, 1), "m", "i", "u", "g", 5.0, None, None, ts(2024, 1, 2)),
        (1, D(2024, 1, 1), "m", "i", "u", "g", 4.0, None, None, ts(2024, 1, 3)),
        (1, D(2024, 1, 1), "m", "i", "u", "g", 4.0, None, None, ts(2024, 1, 3)),
        (3, D(2024, 1, 1), "m", "i", "u", "g", 6.0, None, None, ts(2024, 1, 3)),
    ], "price_id bigint, d date, market string, item string, unit string, grade string, price double, "
       "price_prev_day double, price_prev_year double, loaded_at timestamp_ntz")
    got = mk.clean_daily_prices(raw).collect()
    assert len(got) == 1 and got[0]["price_id"] == 3 and got[0]["price"] == 6.0
    assert mk.clean_daily_prices(raw.repartition(3)).first()["price_id"] == 3


def test_conflicting_dekad_fails_validation(spark):
    q = _quotes(spark, [("m", "i", "202401상순", D(2024, 1, 5), 1.0, None, None),
                        ("m", "i", "202401상순", D(2024, 1, 5), 2.0, None, None),
                        ("m", "i", "202401상순", D(2024, 1, 5), 2.0, None, None)])
    with pytest.raises(ValidationError):
        dk.dekad_series(q)
    assert dk.dekad_series(q.filter("price = 2.0")).count() == 1


def test_planted_window_and_lag_is_recovered(spark):
    import random

    rnd = random.Random(7)
    labels = []
    for y in range(2019, 2025):
        for m in range(1, 13):
            for i, name in enumerate(cal.DEKAD_NAMES):
                labels.append((f"{y}{m:02d}{name}", D(y, m, 5 + 10 * i)))
    signal = [rnd.gauss(0, 1) for _ in labels]
    rollup_rows = [("r", st, lab, a, signal[k]) for k, (lab, a) in enumerate(labels)
                   for st in (areas.HAENAM, areas.DAEGWALLYEONG)]
    rollup = spark.createDataFrame(rollup_rows, "region string, station string, dekad_label string, "
                                                "anchor_d date, rain double")
    prices = [None] * len(labels)
    for k in range(len(labels)):
        window = signal[max(0, k - 4 - 4):k - 4 + 1] if k >= 4 else []
        prices[k] = 100.0 + 3.0 * sum(window) + rnd.gauss(0, 0.01) if k >= 8 else 100.0 + rnd.gauss(0, 5)
    quotes = _quotes(spark, [("m", "i", lab, a, prices[k], None, None) for k, (lab, a) in enumerate(labels)])
    bank = wx.dekad_weather_bank(rollup, range(1, 9), ["rain"])
    g = window_lag_grid(quotes, bank, areas.TWO_STATION_MONTHS, lags=range(0, 7))
    best = g.orderBy(F.col("abs_corr").desc()).first()
    assert (best["n"], best["lag"]) == (5, 4)
    assert best["corr"] > 0.99
    assert not math.isnan(best["corr"])


def test_projection_helpers(spark):
    from cropcast.operators import projection as pj

    df = spark.createDataFrame([(1, "a", None, 2.0)], "station_id int, station string, rain double, `기온_3순` double")
    assert pj.drop_column(df, "station_id").columns == ["station", "rain", "기온_3순"]
    assert pj.drop_column(df.drop("station_id"), "station_id", first_if_absent=True).columns == ["rain", "기온_3순"]
    assert pj.drop_column(df.drop("station_id"), "station_id").columns == ["station", "rain", "기온_3순"]
    assert pj.fill_zero(df).first()["rain"] == 0.0
    long = pj.unpivot_variables(df, ["station"], "순").first()
    assert (long["variable"], long["value"]) == ("기온", 2.0)


def test_per_series_specs_equal_the_literal_spec_builder(spark, data_dir):
    from cropcast.plans import weather as wplan
    from cropcast.plans.common import Job

    from .reference import assert_same

    job = Job(spark, f"{data_dir}/sf0.01", "spec_round_trip")
    series = dk.dekad_series(wplan.quotes(job))
    rollup = wplan.rollup(job)
    bank = wx.dekad_weather_bank(rollup)
    want = dk.dekad_weather_features(series, rollup, dk.WEATHER_SPEC, areas.TWO_STATION_MONTHS)
    got = dk.dekad_weather_features_per_series(
        series, bank, dk.spec_table_of(series, dk.WEATHER_SPEC), areas.TWO_STATION_MONTHS)
    assert want.count() > 0
    assert_same(got, want)


def brute_decompose(values, period, smooth):
    """Classical additive decomposition of one series, written out loop by loop."""
    n, h = len(values), period // 2
    trend = [None] * n
    for t in range(h, n - h):
        if period % 2:
            trend[t] = sum(values[t - h:t + h + 1]) / period
        else:
            inner = sum(values[t - h:t + h + 1]) - 0.5 * (values[t - h] + values[t + h])
            trend[t] = inner / period
    by_phase = {}
    for t in range(n):
        if trend[t] is not None:
            by_phase.setdefault(t % period, []).append(values[t] - trend[t])
    means = {p: sum(v) / len(v) for p, v in by_phase.items()}
    centre = sum(means.values()) / len(means)
    seasonal = [means[t % period] - centre if t % period in means else None for t in range(n)]
    resid = [None if trend[t] is None or seasonal[t] is None else values[t] - trend[t] - seasonal[t]
             for t in range(n)]
    ma = [sum(values[t - smooth + 1:t + 1]) / smooth if t >= smooth - 1 else None for t in range(n)]
    return trend, seasonal, resid, ma


@pytest.mark.parametrize("period", [5, 4])
def test_decomposition_equals_brute_force(spark, period):
    from cropcast.operators.decompose import seasonal_decompose

    # Made-up series: "a" has a planted season, a null price and an extra
    # trend; "b" is shorter than two periods and is left out.
    a = [10.0 + (t % period) * 2.5 + 0.1 * t + ((-1) ** t) * 0.3 for t in range(23)]
    rows = [("a", D(2024, 1, 1) + dt.timedelta(days=t), v) for t, v in enumerate(a)]
    rows.append(("a", D(2023, 12, 31), None))
    rows += [("b", D(2024, 1, 1) + dt.timedelta(days=t), float(t)) for t in range(2 * period - 1)]
    df = spark.createDataFrame(rows, "k string, d date, price double")
    got = seasonal_decompose(df, ["k"], "d", "price", period=period, smooth=3).orderBy("d").collect()
    assert {r["k"] for r in got} == {"a"} and len(got) == len(a)
    trend, seasonal, resid, ma = brute_decompose(a, period, 3)

    def close(x, y):
        return (x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-9)

    for t, r in enumerate(got):
        assert close(r["trend"], trend[t]) and close(r["seasonal"], seasonal[t])
        assert close(r["resid"], resid[t]) and close(r["ma3"], ma[t])


def test_purged_split_leaves_out_rows_that_see_the_test_period(spark, data_dir):
    from cropcast.operators.market import daily_forecast_features
    from cropcast.plans import prices
    from cropcast.plans.common import Job

    features = daily_forecast_features(prices.joined_daily(Job(spark, f"{data_dir}/sf0.001", "test")), target_date=True)
    start = F.lit(prices.TEST_START).cast("date")
    plain, purged = prices.split_labels(features), prices.split_labels(features, purge=True)
    seen = plain.filter((F.col("split") == "train") & (F.col("target_d") >= start))
    series = features.select(*prices.SERIES).distinct().count()
    assert seen.count() == 7 * series
    assert purged.filter((F.col("split") == "train") & (F.col("target_d") >= start)).count() == 0
    assert purged.filter("split = 'train'").count() == plain.filter("split = 'train'").count() - 7 * series
    assert purged.filter("split = 'test'").count() == plain.filter("split = 'test'").count()


def test_season_grades_without_trades_and_with_odd_names(spark, data_dir):
    from cropcast.operators.regional import season_grade_matrix
    from cropcast.sources.tables import read_table

    trades = read_table(spark, f"{data_dir}/sf0.001", "origin_trades")
    assert season_grade_matrix(trades.limit(0)).count() == 0
    odd = trades.limit(50).withColumn("grade", F.concat(F.lit("`"), F.col("volume").cast("string"), F.lit(".`")))
    found = season_grade_matrix(odd)
    assert found.count() == found.select("season", "province").distinct().count() * found.select("grade").distinct().count()
