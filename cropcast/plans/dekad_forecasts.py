"""Forecasts of the next ten-day price, for all series at once.

Features and targets are z-scored by series, so one boosted-tree model serves
series of any price level, and all series' challengers are trained from one
grouped aggregate. The number of Spark jobs doesn't grow with the series.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.functions import calendar as cal
from cropcast.functions.areas import TWO_STATION_MONTHS
from cropcast.operators import dekads as dk
from cropcast.operators import evaluation as ev
from cropcast.operators import forecasters as fc
from cropcast.operators import weather as wx
from cropcast.operators.series import ordered
from cropcast.plans import dekads as dplan
from cropcast.plans import weather as wplan
from cropcast.plans.common import Job

SERIES = list(dk.DEKAD_SERIES)
WEATHER_FEATURES = (*dk.WEATHER_FEATURE_PRICE_COLS, *(f"wx_{v}" for v in wx.STATION_VARS))
PLACE = (*SERIES, "dekad_label", "anchor_d", "price", "target")
#: The share of a series' training rows, in date order, that models are fitted on before the rest judges them.
FITTED_SHARE = 0.8


def model_forecasts(
    job: Job, part: str, feats: DataFrame, features: Sequence[str], train: Column, score: Column,
    primary: fc.Boosted | None = None, challenger: fc.Challenger | None = None,
) -> DataFrame:
    """Forecasts for the rows ``score`` of ``feats`` by models that saw the rows ``train`` only.

    Returns :data:`PLACE`, model (``boosted`` for the ``primary``, and
    ``challenger``) and predicted, which is null for a series without training rows and
    for a row with a missing feature. The scaled rows, the trees and the
    challengers' weights are stored under ``part``.
    """
    flags = {"_train": F.coalesce(train, F.lit(False)), "_score": F.coalesce(score, F.lit(False))}
    marked = feats.withColumns(flags)
    scaled, _stats = fc.standardize_wide(marked, SERIES, [*features, "target"], "_train")
    scaled = job.write(scaled, f"{part}_scaled")
    z = [f"z_{c}" for c in features]
    known, rows = scaled.filter("_train"), scaled.filter("_score")
    complete = F.forall(F.array(*z), lambda v: v.isNotNull())
    deviation = F.when(F.col("_s_target") == 0, F.lit(1.0)).otherwise(F.col("_s_target"))

    def forecasts(scored: DataFrame, value: str | Column, model: str) -> DataFrame:
        restored = F.when(complete, (F.col(value) if isinstance(value, str) else value) * deviation + F.col("_m_target"))
        return scored.select(*PLACE, F.lit(model).alias("model"), restored.alias("predicted"))

    found = []
    trees = None if primary is None else fc.fit_pooled(primary, known, z, "z_target")
    if trees is not None:
        trees.write().save(f"{job.out}/{part}_trees")
        found.append(forecasts(trees.transform(fc.assemble(rows, z)), "prediction", "boosted"))
    if challenger is not None:
        roles = dk.validation_tail(known, FITTED_SHARE).select(*SERIES, "dekad_label", "role")
        weights = job.write(fc.train_challengers(known.join(roles, [*SERIES, "dekad_label"]), SERIES, z, "z_target", "role", challenger),
                            f"{part}_challengers")
        found.append(forecasts(rows.join(weights, SERIES), fc.linear_prediction(z), "challenger"))
    models = [name for name, setting in (("boosted", primary), ("challenger", challenger)) if setting]
    unknown = marked.filter("_score").join(known.select(*SERIES).distinct(), SERIES, "left_anti")
    result = unknown.select(*PLACE, F.explode(F.array(*map(F.lit, models))).alias("model"), F.lit(None).cast("double").alias("predicted"))
    for own in found:
        result = result.unionByName(own)
    return job.write(result, part)


def _at_once(*steps: Callable[[], DataFrame]) -> list[DataFrame]:
    """The results of independent steps, which leave most of a cluster idle one after another."""
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def _report_rows(forecasts: DataFrame, *more: str) -> DataFrame:
    named = forecasts.select(*SERIES, "dekad_label", F.col("price").alias("current"), F.col("target").alias("actual"), "predicted", "model", *more)
    return ev.with_errors(named).select(*SERIES, "dekad_label", *ev.FORECAST_COLS, *more)


def _last_value(rows: DataFrame) -> DataFrame:
    return rows.select(*PLACE, F.lit("last_value").alias("model"), F.col("price").alias("predicted"))


def _store_metrics(job: Job, forecasts: DataFrame) -> DataFrame:
    metrics = job.write(ev.regression_metrics(forecasts, SERIES), "metrics")
    job.report(metrics=f"{job.out}/metrics")
    return metrics


def _store_report(job: Job, report: DataFrame) -> DataFrame:
    stored = job.write(report, "prediction_report")
    job.report(csv=job.write_csv(stored, "prediction_report_csv"))
    return stored


def champion_forecast(job: Job, feats: DataFrame, features: Sequence[str], primary: fc.Boosted, challenger: fc.Challenger) -> DataFrame:
    """Primary and challenger on one feature table; each series' test forecasts by the one with the lower error.

    The reported metrics also score the last-value yardstick. A series that
    no model could learn keeps its rows, without a prediction.
    """
    stored = job.write(feats, "features")
    before = F.col("anchor_d") < F.lit(dplan.TEST_START).cast("date")
    forecasts = _report_rows(model_forecasts(job, "forecasts", stored, features, before, dplan.is_test(), primary, challenger))
    metrics = _store_metrics(job, forecasts.unionByName(_report_rows(_last_value(stored.filter(dplan.is_test())))))
    won = ev.select_champion(metrics, SERIES, "boosted", "challenger").select(*SERIES, "champion")
    champions = forecasts.select(*SERIES).distinct().join(won, SERIES, "left").select(
        *SERIES, F.coalesce("champion", F.lit("challenger")).alias("champion"))
    return _store_report(job, ev.champion_forecasts(forecasts, champions, SERIES).select(*SERIES, "dekad_label", *ev.FORECAST_COLS))


def dekad_price_forecast_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Boosted trees against an early-stopped challenger on price-only dekad features."""
    job = Job(spark, root, "dekad_price_forecast_baseline")
    return champion_forecast(job, dplan.features(job), dk.DEKAD_PRICE_FEATURES, fc.DEKAD_BASELINE, fc.Challenger(patience=20))


def _weather_forecast(job: Job, spec: Mapping[str, tuple[int, int]]) -> DataFrame:
    return champion_forecast(job, wplan.weather_features(job, spec), WEATHER_FEATURES, fc.DEKAD_WEATHER, fc.Challenger(patience=15))


def dekad_weather_forecast_by_spec(spark: SparkSession, root: str) -> DataFrame:
    """Champion forecasts from price and per-variable weather features."""
    return _weather_forecast(Job(spark, root, "dekad_weather_forecast_by_spec"), dk.WEATHER_SPEC)


def dekad_weather_forecast_uniform(spark: SparkSession, root: str, n: int = 3, lag: int = 3) -> DataFrame:
    """Champion forecasts with one weather window and lag for every variable."""
    return _weather_forecast(Job(spark, root, "dekad_weather_forecast_uniform"), dk.uniform_spec(n, lag))


def early_stopped_challenger(spark: SparkSession, root: str) -> DataFrame:
    """The challenger alone on price-only dekad features, stopped on the validation tail."""
    job = Job(spark, root, "early_stopped_challenger")
    before = F.col("anchor_d") < F.lit(dplan.TEST_START).cast("date")
    scored = model_forecasts(job, "forecasts", job.write(dplan.features(job), "features"), dk.DEKAD_PRICE_FEATURES,
                             before, dplan.is_test(), challenger=fc.Challenger(patience=20))
    return _report_rows(scored)


def _in_fitted_share(rows: DataFrame) -> DataFrame:
    """``rows`` with ``fitted``, whether a row lies in its series' first :data:`FITTED_SHARE`, by date."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*SERIES))
    return rows.withColumn("fitted", F.row_number().over(ordered(SERIES, "anchor_d")) <= F.floor(n * 4 / 5))


def leak_free_dekad_forecast(spark: SparkSession, root: str, primary: fc.Boosted = fc.DEKAD_WEATHER) -> DataFrame:
    """Forecasts of the test year by windows, models and champions that were chosen before it.

    Three choices are nested in time. Each series' window and lag per weather
    variable come from the correlations before the test year. The candidates
    are then fitted on the first four fifths of the training rows and judged
    on the rest, and the champion is fitted anew on all of them. A row whose
    target is a price of the test year trains nothing. A series that no row
    could judge is forecast by its last value.
    """
    job = Job(spark, root, "leak_free_dekad_forecast")
    bank = job.write(wx.dekad_weather_bank(wplan.routed_rollup(job)), "bank")
    series = dk.dekad_series(wplan.quotes(job))
    specs = job.write(wplan.discovered_specs(series, wplan.grid(job, bank=bank, before_year=wplan.TEST_YEAR)), "specs")
    feats = dk.dekad_weather_features_per_series(series, bank, specs, TWO_STATION_MONTHS, target_date=True)
    start = F.lit(dplan.TEST_START).cast("date")
    feats = job.write(feats, "features")
    train = job.write(_in_fitted_share(feats.filter(F.col("target_d") < start)), "training")
    cfg = fc.Challenger(patience=15)

    held_out, tested = _at_once(
        lambda: model_forecasts(job, "held_out", train, WEATHER_FEATURES, F.col("fitted"), ~F.col("fitted"), primary, cfg),
        lambda: model_forecasts(job, "forecasts", feats, WEATHER_FEATURES, F.col("target_d") < start, dplan.is_test(), primary, cfg))
    judged = held_out.unionByName(_last_value(train.filter("not fitted")))
    scores = job.write(judged.groupBy(*SERIES, "model").agg(F.avg(F.abs(F.col("target") - F.col("predicted"))).alias("selection_mae")), "scores")
    best = scores.filter("selection_mae is not null").groupBy(*SERIES).agg(F.min(F.struct("selection_mae", "model")).alias("best"))

    forecasts = tested.unionByName(_last_value(feats.filter(dplan.is_test())))
    chosen = forecasts.join(best, SERIES, "left").filter(F.col("model") == F.coalesce("best.model", F.lit("last_value")))
    return _store_report(job, _report_rows(chosen.withColumn("selection_mae", F.col("best.selection_mae")), "selection_mae"))


def next_dekad_price_outlook(spark: SparkSession, root: str, primary: fc.Boosted = fc.DEKAD_BASELINE) -> DataFrame:
    """The next, not yet quoted price of every series, with the range that past errors suggest.

    The forecast starts from a series' last quoted dekad. Its range spans the
    10th to the 90th percentile of the series' errors in the last fifth of its
    rows, forecast by a model that didn't see them.
    """
    job = Job(spark, root, "next_dekad_price_outlook")
    rows = job.write(dk.dekad_price_features(dplan.series(job), complete=False), "rows")
    feats = job.write(_in_fitted_share(rows.na.drop(subset=["target", *dk.DEKAD_PRICE_FEATURES])), "features")
    last = rows.filter("price is not null").groupBy(*SERIES).agg(F.max("anchor_d").alias("anchor_d"))
    origins = rows.join(last, [*SERIES, "anchor_d"]).withColumns({"is_origin": F.lit(True), "target": F.lit(None).cast("double")})
    learned = feats.drop("fitted").withColumn("is_origin", F.lit(False)).unionByName(origins)
    past, ahead = _at_once(
        lambda: model_forecasts(job, "past", feats, dk.DEKAD_PRICE_FEATURES, F.col("fitted"), ~F.col("fitted"), primary),
        lambda: model_forecasts(job, "ahead", learned, dk.DEKAD_PRICE_FEATURES, ~F.col("is_origin"), F.col("is_origin"), primary))
    errors = job.write(past.filter("predicted is not null").select(*SERIES, "dekad_label", (F.col("target") - F.col("predicted")).alias("error")), "errors")
    spread = errors.groupBy(*SERIES).agg(F.percentile("error", F.lit(0.1)).alias("below"), F.percentile("error", F.lit(0.9)).alias("above"))
    outlook = ahead.join(spread, SERIES, "left").select(
        *SERIES, F.col("dekad_label").alias("origin_label"), cal.dekad_label(cal.next_dekad("anchor_d")).alias("target_label"),
        F.col("price").alias("current"), "predicted", (F.col("predicted") + F.col("below")).alias("low"),
        (F.col("predicted") + F.col("above")).alias("high"))
    return job.write(outlook, "outlook")
