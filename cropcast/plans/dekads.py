"""Jobs over the ten-day price quotes: series checks, features and yardstick forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import dekads as dk
from cropcast.operators import evaluation as ev
from cropcast.operators.market import PRICE_SERIES
from cropcast.plans.common import Job

SERIES = list(dk.DEKAD_SERIES)
TEST_START, TEST_END = "2025-01-01", "2025-12-31"
PRIMARY, CHALLENGER = "last_value", "prior_mean_3"


def quotes(job: Job) -> DataFrame:
    good, _bad = dk.quote_dates(job.table("dekad_quotes"))
    return good


def series(job: Job) -> DataFrame:
    return dk.dekad_series(quotes(job))


def features(job: Job) -> DataFrame:
    return dk.dekad_price_features(series(job))


def is_test(col: str = "anchor_d"):
    return F.col(col).between(F.lit(TEST_START).cast("date"), F.lit(TEST_END).cast("date"))


def dekad_quote_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dekad quotes with anchor dates; malformed labels are quarantined and counted."""
    job = Job(spark, root, "dekad_quote_dates")
    good, bad = dk.quote_dates(job.table("dekad_quotes"))
    job.report(quarantined_rows=job.write(bad, "quarantine").count())
    return good


def dekad_price_series_check(spark: SparkSession, root: str) -> DataFrame:
    """Missing, repeated and conflicting dekads per series."""
    return dk.series_check(quotes(Job(spark, root, "dekad_price_series_check")))


def dekad_price_from_daily(spark: SparkSession, root: str) -> DataFrame:
    """Dekad price series built from the clean daily prices."""
    from cropcast.plans.prices import clean_prices

    return dk.dekad_price_from_daily(clean_prices(Job(spark, root, "dekad_price_from_daily")), PRICE_SERIES)


def prior_price_averages(spark: SparkSession, root: str) -> DataFrame:
    """Means of the 3 and 6 dekad prices before each row, partial and strict."""
    return dk.prior_price_averages(series(Job(spark, root, "prior_price_averages")))


def price_change(spark: SparkSession, root: str) -> DataFrame:
    """Relative change of each dekad price from the previous one, and its lag."""
    return dk.price_change(series(Job(spark, root, "price_change")))


def dekad_price_features(spark: SparkSession, root: str) -> DataFrame:
    """Target and twelve price-only features per dekad row."""
    return features(Job(spark, root, "dekad_price_features"))


def validation_tail(spark: SparkSession, root: str) -> DataFrame:
    """The last fifth of each series' training rows held out for validation."""
    f = features(Job(spark, root, "validation_tail"))
    return dk.validation_tail(f.filter(F.col("anchor_d") < F.lit(TEST_START).cast("date")))


def origin_rows(feats: DataFrame) -> DataFrame:
    """Test rows as forecast origins: the row's price is current, next dekad's is actual."""
    return feats.filter(is_test()).select(
        *SERIES, "dekad_label", "anchor_d", F.col("price").alias("current"),
        F.col("target").alias("actual"), "prior_mean_3",
    )


def yardstick_forecasts(job: Job, with_strict: bool = False) -> DataFrame:
    """Deterministic forecasts of the test rows: last value and the prior 3-dekad mean.

    Every model's prediction is taken from the same pass over the feature
    rows, one struct per model exploded into rows, so the series is derived
    once however many yardsticks are scored.
    """
    rows = origin_rows(features(job))
    predictions = [(PRIMARY, F.col("current")), (CHALLENGER, F.col("prior_mean_3"))]
    if with_strict:
        strict = dk.prior_price_averages(series(job)).select(
            *SERIES, "dekad_label", "prior_mean_3_strict"
        )
        rows = rows.join(strict, [*SERIES, "dekad_label"], "left")
        predictions.append(("prior_mean_3_strict", F.col("prior_mean_3_strict")))
    per_model = F.explode(F.array(*[
        F.struct(c.cast("double").alias("predicted"), F.lit(name).alias("model"))
        for name, c in predictions
    ])).alias("_m")
    out = rows.select(*SERIES, "dekad_label", "current", "actual", per_model).select(
        *SERIES, "dekad_label", "current", "actual", "_m.predicted", "_m.model"
    )
    return ev.with_errors(out)


def last_value_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Yardstick: next dekad's price equals the current one, for every test row."""
    fc = yardstick_forecasts(Job(spark, root, "last_value_forecast"))
    return fc.filter(F.col("model") == PRIMARY).select(*SERIES, "dekad_label", *ev.FORECAST_COLS)


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """MAE, RMSE, R² and MAPE of the yardstick forecasts per series and model."""
    fc = yardstick_forecasts(Job(spark, root, "regression_metrics"))
    return ev.regression_metrics(fc, SERIES).select(
        *SERIES, "model", "n", "mae", "rmse", "r2", "mape", "n_mape"
    )


def select_champion(spark: SparkSession, root: str) -> DataFrame:
    """Per series the yardstick with the lower test MAE, the challenger winning ties."""
    fc = yardstick_forecasts(Job(spark, root, "select_champion"))
    return ev.select_champion(ev.regression_metrics(fc, SERIES), SERIES, PRIMARY, CHALLENGER)


def model_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Yardstick forecasters ranked per series by test R²."""
    fc = yardstick_forecasts(Job(spark, root, "model_leaderboard"), with_strict=True)
    return ev.leaderboard(ev.regression_metrics(fc, SERIES), SERIES)


def report_rows(job: Job) -> DataFrame:
    fc = yardstick_forecasts(job)
    champ = ev.select_champion(ev.regression_metrics(fc, SERIES), SERIES, PRIMARY, CHALLENGER)
    return ev.champion_forecasts(fc.filter(F.col("predicted").isNotNull()), champ, SERIES).select(
        *SERIES, "dekad_label", *ev.FORECAST_COLS
    )


def prediction_report(spark: SparkSession, root: str) -> DataFrame:
    """The champion's test forecasts, also written as a headed CSV with a byte-order mark."""
    job = Job(spark, root, "prediction_report")
    stored = job.write(report_rows(job), "prediction_report")
    job.report(csv=job.write_csv(stored, "prediction_report_csv"))
    return stored


def forecast_diagnostics(spark: SparkSession, root: str) -> DataFrame:
    """Price history and test forecasts on one timeline, for the forecast chart."""
    job = Job(spark, root, "forecast_diagnostics")
    return ev.forecast_diagnostics(features(job), report_rows(job), TEST_START, TEST_END, SERIES)


def top_model_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Actual test prices beside each series' three best-ranked forecasters."""
    job = Job(spark, root, "top_model_overlay")
    fc = yardstick_forecasts(job, with_strict=True)
    board = ev.leaderboard(ev.regression_metrics(fc, SERIES), SERIES)
    return ev.top_model_overlay(board, fc, SERIES, "dekad_label")
