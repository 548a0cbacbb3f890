"""Scoring forecasts: metrics, champion choice, leaderboards and report tables.

A forecast table has one row per series, origin row and model, with
``actual`` and ``predicted``. Every metric is one grouped aggregate over it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FORECAST_COLS = (
    "current", "actual", "predicted", "error", "error_pct", "model",
)


def with_errors(forecasts: DataFrame) -> DataFrame:
    """Signed error (positive means the forecast was low) and percent error."""
    e = F.col("actual") - F.col("predicted")
    return forecasts.withColumn("error", e).withColumn(
        "error_pct", F.try_divide(e, F.col("actual")) * F.lit(100.0)
    )


def regression_metrics(forecasts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """MAE, RMSE, R² against the test mean, and MAPE per series and model.

    Rows without a prediction are skipped. R² is null when the actuals have
    no variance; MAPE uses rows with a non-zero actual and reports how many.
    """
    scored = forecasts.filter(F.col("predicted").isNotNull()).withColumn(
        "_e", F.col("actual") - F.col("predicted")
    )
    nonzero = F.col("actual") != 0
    return scored.groupBy(*keys, "model").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("_e")).alias("mae"),
        F.sqrt(F.avg(F.col("_e") * F.col("_e"))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.avg(F.col("_e") * F.col("_e")), F.var_pop("actual"))).alias("r2"),
        F.avg(F.when(nonzero, F.abs("_e") / F.abs("actual") * F.lit(100.0))).alias("mape"),
        F.count_if(nonzero).alias("n_mape"),
    )


def select_champion(
    metrics: DataFrame, keys: Sequence[str], primary: str, challenger: str
) -> DataFrame:
    """Per series the model with the lower MAE; the challenger wins ties.

    The challenger also wins when the primary has no score; the primary wins
    only when it is the sole model scored.
    """
    pm = F.max(F.when(F.col("model") == primary, F.col("mae")))
    cm = F.max(F.when(F.col("model") == challenger, F.col("mae")))
    both = metrics.filter(F.col("model").isin(primary, challenger)).groupBy(*keys).agg(
        pm.alias("_pm"), cm.alias("_cm"),
        F.max(F.col("model") == primary).alias("_hp"),
        F.max(F.col("model") == challenger).alias("_hc"),
    )
    challenger_wins = F.coalesce(F.col("_hc"), F.lit(False)) & (
        ~F.coalesce(F.col("_hp"), F.lit(False)) | (F.col("_cm") <= F.col("_pm"))
    )
    return both.select(
        *keys,
        F.when(challenger_wins, F.lit(challenger)).otherwise(F.lit(primary)).alias("champion"),
        F.when(challenger_wins, F.col("_cm")).otherwise(F.col("_pm")).alias("champion_mae"),
        F.when(challenger_wins, F.col("_pm")).otherwise(F.col("_cm")).alias("other_mae"),
    )


def leaderboard(metrics: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Models ranked per series by R² (nulls last), then name."""
    order = Window.partitionBy(*keys).orderBy(F.col("r2").desc_nulls_last(), "model")
    return metrics.withColumn("rnk", F.row_number().over(order)).select(
        *keys, "model", "rnk", "r2", "rmse", "mae",
        (F.col("rnk") <= 3).alias("top3"), (F.col("rnk") == 1).alias("winner"),
    )


def champion_forecasts(forecasts: DataFrame, champion: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The champion model's forecast rows of each series."""
    chosen = champion.select(*keys, F.col("champion").alias("model"))
    return forecasts.join(chosen, [*keys, "model"], "inner")


def forecast_diagnostics(
    features: DataFrame, report: DataFrame, test_start: str, test_end: str, keys: Sequence[str]
) -> DataFrame:
    """History and test forecasts on one timeline, with errors flagged and the value range.

    ``lo`` and ``hi`` span the actual and predicted values of a series'
    forecast rows and are repeated on every row of the series.
    """
    start, end = F.lit(test_start).cast("date"), F.lit(test_end).cast("date")
    phase = (
        F.when(F.col("anchor_d") < start, F.lit("history"))
        .when(F.col("anchor_d") <= end, F.lit("forecast"))
    )
    rep = report.select(*keys, "dekad_label", F.col("predicted").alias("_pred"),
                        F.col("error").alias("_err"), F.col("actual").alias("_act"))
    rows = features.select(*keys, "dekad_label", "anchor_d", "price").withColumn("phase", phase)
    joined = rows.join(rep, [*keys, "dekad_label"], "left")
    is_fc = F.col("phase") == "forecast"
    span = report.groupBy(*keys).agg(
        F.least(F.min("actual"), F.min("predicted")).alias("lo"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("hi"),
    )
    return joined.join(span, list(keys), "left").select(
        *keys, "dekad_label", "anchor_d", "phase", "price",
        F.when(is_fc, F.col("_pred")).alias("predicted"),
        F.when(is_fc & F.col("_err").isNotNull(), F.col("_err") > 0).alias("under"),
        "lo", "hi",
    )


def top_model_overlay(board: DataFrame, forecasts: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    """Actuals beside the predictions of each series' three best-ranked models."""
    best = board.filter(F.col("top3")).select(*keys, "model", "rnk")
    return forecasts.filter(F.col("predicted").isNotNull()).join(best, [*keys, "model"], "inner").select(
        *keys, time_col, "model", "rnk", "actual", "predicted"
    )
