"""Ten-day (dekad) price series: parsing, validation and forecast features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions import calendar as cal
from cropcast.functions.areas import station_for_month
from cropcast.functions.stats import ratio
from cropcast.operators.dedupe import require_unique
from cropcast.operators.market import PRICE_SERIES
from cropcast.operators.series import (
    ordered,
    prior_mean,
    prior_mean_strict,
    with_carried_change,
)
from cropcast.operators.weather import BANK_MEAN_VARS, STATION_VARS

DEKAD_SERIES = ("market", "item")
QUOTE_COLS = ("market", "item", "dekad_label", "anchor_d", "price", "prev_year", "normal_price")

# Window and lag, in dekads, of each weather variable in the per-variable preset.
WEATHER_SPEC: dict[str, tuple[int, int]] = {
    "humidity": (22, 12),
    "temp_min": (9, 0),
    "temp_max": (25, 8),
    "rain": (9, 0),
    "temp_avg": (24, 9),
    "sunshine": (5, 12),
    "radiation": (30, 9),
}

DEKAD_PRICE_FEATURES = (
    "lag_1", "lag_2", "lag_3", "prior_mean_3", "prior_mean_6", "change_lag_1",
    "ratio_prev_year", "ratio_normal", "month_sin", "month_cos", "prev_year", "normal_price",
)
WEATHER_FEATURE_PRICE_COLS = (
    "lag_1", "lag_2", "prior_mean_3_strict", "change", "month_sin", "month_cos",
)


def uniform_spec(n: int = 3, lag: int = 3, variables: Sequence[str] = STATION_VARS):
    """The same window and lag for every weather variable."""
    return {v: (n, lag) for v in variables}


def quote_dates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quotes with well-formed labels and their anchor dates, and the quarantined rest."""
    ok = cal.label_is_well_formed("dekad_label")
    good = raw.filter(ok).withColumn("anchor_d", cal.label_anchor_date("dekad_label"))
    return good.select(*QUOTE_COLS), raw.filter(~ok)


def dekad_series(quotes: DataFrame, validate: bool = True) -> DataFrame:
    """Identical quote rows collapsed to one row per series and dekad.

    With ``validate`` a dekad holding two different rows raises
    :class:`~cropcast.operators.dedupe.ValidationError`.
    """
    rows = quotes.dropDuplicates()
    if validate:
        require_unique(rows, [*DEKAD_SERIES, "dekad_label"], "dekad price series")
    return rows


def series_check(quotes: DataFrame) -> DataFrame:
    """Missing, repeated and conflicting dekads per series, before features are built.

    Two partial aggregates: rows reduced to distinct rows with their copies,
    then distinct rows to dekads.
    """
    cols = list(QUOTE_COLS)
    distinct = quotes.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_dekad = distinct.groupBy(*DEKAD_SERIES, "dekad_label", "anchor_d").agg(
        F.sum("copies").alias("rows"),
        F.count(F.lit(1)).alias("variants"),
        F.sum(F.when(F.col("price").isNull(), F.col("copies")).otherwise(0)).alias("null_price"),
    )
    ordinal = cal.dekad_ordinal("anchor_d")
    return (
        per_dekad.groupBy(*DEKAD_SERIES)
        .agg(
            F.sum("rows").cast("bigint").alias("n_rows"),
            F.min_by("dekad_label", "anchor_d").alias("first_label"),
            F.max_by("dekad_label", "anchor_d").alias("last_label"),
            F.count(F.lit(1)).alias("n_dekads"),
            (F.max(ordinal) - F.min(ordinal) + 1).alias("_span"),
            F.sum(F.col("rows") - F.col("variants")).cast("bigint").alias("n_repeated"),
            F.count_if(F.col("variants") > 1).alias("n_conflicts"),
            F.sum("null_price").cast("bigint").alias("n_null_price"),
        )
        .withColumn("n_gaps", (F.col("_span") - F.col("n_dekads")).cast("bigint"))
        .select(
            *DEKAD_SERIES, "n_rows", "first_label", "last_label", "n_dekads", "n_gaps",
            "n_repeated", "n_conflicts", "n_null_price",
        )
    )


def dekad_price_from_daily(clean_prices: DataFrame, keys: Sequence[str] = PRICE_SERIES) -> DataFrame:
    """Dekad means of priced days, with last year's and the normal value of the same dekad.

    ``prev_year`` is the same dekad position exactly one year earlier;
    ``normal_price`` the mean over all earlier years. Both are windows over
    (series, month, dekad index), which hold one row per year.
    """
    priced = clean_prices.filter(F.col("price").isNotNull())
    dek = (
        priced.groupBy(*keys, cal.anchor_date("d").alias("anchor_d"))
        .agg(F.avg("price").alias("price"), F.count(F.lit(1)).alias("n_days"))
        .withColumn("dekad_label", cal.dekad_label("anchor_d"))
        .withColumn("_yr", F.year("anchor_d"))
        .withColumn("_pos", F.month("anchor_d") * 3 + cal.dekad_index("anchor_d"))
    )
    by_year = Window.partitionBy(*keys, "_pos").orderBy("_yr")
    return dek.select(
        *keys, "dekad_label", "anchor_d", "price",
        F.avg("price").over(by_year.rangeBetween(-1, -1)).alias("prev_year"),
        F.avg("price").over(by_year.rowsBetween(Window.unboundedPreceding, -1)).alias("normal_price"),
        "n_days",
    )


def prior_price_averages(series: DataFrame) -> DataFrame:
    w = ordered(DEKAD_SERIES, "anchor_d")
    return series.select(
        *DEKAD_SERIES, "dekad_label", "anchor_d", "price",
        prior_mean("price", w, 3).alias("prior_mean_3"),
        prior_mean("price", w, 6).alias("prior_mean_6"),
        prior_mean_strict("price", w, 3).alias("prior_mean_3_strict"),
    )


def price_change(series: DataFrame) -> DataFrame:
    w = ordered(DEKAD_SERIES, "anchor_d")
    changed = with_carried_change(series, DEKAD_SERIES, "anchor_d", "price")
    return changed.select(
        *DEKAD_SERIES, "dekad_label", "price", "change",
        F.lag("change", 1).over(w).alias("change_lag_1"),
    )


def dekad_price_features(series: DataFrame, target_date: bool = False, complete: bool = True) -> DataFrame:
    """Target (next dekad's price) and twelve price features per dekad row.

    Missing previous-year and normal prices take the row's price; rows with a
    null target or feature are dropped only after all features are built.
    ``target_date`` adds the anchor date of the target's dekad as ``target_d``.
    Without ``complete`` no row is dropped.
    """
    w = ordered(DEKAD_SERIES, "anchor_d")
    dated = [F.lead("anchor_d", 1).over(w).alias("target_d")] if target_date else []
    base = with_carried_change(series, DEKAD_SERIES, "anchor_d", "price").select(
        *DEKAD_SERIES, "dekad_label", "anchor_d", "price", "change",
        F.coalesce("prev_year", "price").alias("prev_year"),
        F.coalesce("normal_price", "price").alias("normal_price"),
    )
    sin, cos = cal.month_angle(F.month("anchor_d"))
    feats = base.select(
        *DEKAD_SERIES, "dekad_label", "anchor_d", "price",
        F.lead("price", 1).over(w).alias("target"),
        F.lag("price", 1).over(w).alias("lag_1"),
        F.lag("price", 2).over(w).alias("lag_2"),
        F.lag("price", 3).over(w).alias("lag_3"),
        prior_mean("price", w, 3).alias("prior_mean_3"),
        prior_mean("price", w, 6).alias("prior_mean_6"),
        F.lag("change", 1).over(w).alias("change_lag_1"),
        ratio("price", F.col("prev_year") + 1).alias("ratio_prev_year"),
        ratio("price", F.col("normal_price") + 1).alias("ratio_normal"),
        sin.alias("month_sin"), cos.alias("month_cos"),
        "prev_year", "normal_price", *dated,
    )
    return feats.na.drop(subset=["target", *DEKAD_PRICE_FEATURES]) if complete else feats


def validation_tail(train: DataFrame, fraction: float = 0.8) -> DataFrame:
    """Mark the last ``1 - fraction`` of each series' time-ordered rows for validation."""
    w = ordered(DEKAD_SERIES, "anchor_d")
    n = F.count(F.lit(1)).over(Window.partitionBy(*DEKAD_SERIES))
    return train.select(
        *DEKAD_SERIES, "dekad_label", "anchor_d",
        F.when(F.row_number().over(w) > F.floor(n * F.lit(fraction)), F.lit("validation"))
        .otherwise(F.lit("fit")).alias("role"),
    )


def weather_at_spec(
    rollup: DataFrame, spec: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """For each station and dekad, each variable's trailing window of its spec size.

    The wide form of the window bank restricted to one window per variable:
    one window pass per station instead of the full 210-cell bank.
    """
    w = ordered(["station"], "anchor_d")
    cols = []
    for var, (n, _lag) in spec.items():
        frame = w.rowsBetween(-(n - 1), 0)
        agg = F.avg(var) if var in BANK_MEAN_VARS else F.sum(var)
        cols.append(agg.over(frame).alias(f"_bank_{var}"))
    return rollup.select(F.col("station").alias("source_station"), "dekad_label", *cols)


def dekad_weather_features(
    series: DataFrame,
    rollup: DataFrame,
    spec: Mapping[str, tuple[int, int]],
    station_by_month: Mapping[int, str],
) -> DataFrame:
    """Price and weather features for the one-dekad-ahead forecast.

    Order matters: (1) each row takes the banked value of the station in
    season for its own dekad, and the series then lags it by the variable's
    lag, so a lag can reach back into another station's season; (2) rows with
    a null in any column are dropped; (3) price features are computed on the
    remaining rows, so their lags bridge the removed rows; (4) incomplete
    rows are dropped again.
    """
    routed = series.withColumn(
        "source_station", station_for_month(F.month("anchor_d"), station_by_month)
    )
    spliced = routed.join(weather_at_spec(rollup, spec), ["source_station", "dekad_label"], "left")
    w = ordered(DEKAD_SERIES, "anchor_d")
    wx = []
    for var, (_n, lag) in spec.items():
        value = F.col(f"_bank_{var}")
        wx.append((value if lag == 0 else F.lag(value, lag).over(w)).alias(f"wx_{var}"))
    step1 = spliced.select(*QUOTE_COLS, *wx)
    return finish_weather_features(step1, [v for v in STATION_VARS if v in spec])


def finish_weather_features(spliced: DataFrame, variables: Sequence[str], target_date: bool = False) -> DataFrame:
    """Steps (2)-(4) of the weather feature table over rows already holding ``wx_*``.

    ``target_date`` adds the anchor date of the target's dekad as ``target_d``.
    """
    w = ordered(DEKAD_SERIES, "anchor_d")
    dated = [F.lead("anchor_d", 1).over(w).alias("target_d")] if target_date else []
    step1 = spliced.select(*QUOTE_COLS, *[f"wx_{v}" for v in variables]).na.drop()
    step3 = with_carried_change(step1, DEKAD_SERIES, "anchor_d", "price")
    sin, cos = cal.month_angle(F.month("anchor_d"))
    out = step3.select(
        *DEKAD_SERIES, "dekad_label", "anchor_d", "price",
        F.lead("price", 1).over(w).alias("target"),
        F.lag("price", 1).over(w).alias("lag_1"),
        F.lag("price", 2).over(w).alias("lag_2"),
        prior_mean_strict("price", w, 3).alias("prior_mean_3_strict"),
        "change",
        sin.alias("month_sin"), cos.alias("month_cos"),
        *[F.col(f"wx_{v}") for v in variables], *dated,
    )
    return out.na.drop()


def spec_table_of(series: DataFrame, spec: Mapping[str, tuple[int, int]]) -> DataFrame:
    """One fixed spec as a table with a row per series and variable."""
    cells = F.array(*[
        F.struct(F.lit(v).alias("variable"), F.lit(n).alias("n"), F.lit(lag).alias("lag"))
        for v, (n, lag) in spec.items()
    ])
    return series.select(*DEKAD_SERIES).distinct().select(*DEKAD_SERIES, F.explode(cells).alias("s")).select(
        *DEKAD_SERIES, "s.variable", "s.n", "s.lag")


def dekad_weather_features_per_series(
    series: DataFrame,
    bank: DataFrame,
    specs: DataFrame,
    station_by_month: Mapping[int, str],
    variables: Sequence[str] = STATION_VARS,
    target_date: bool = False,
) -> DataFrame:
    """Weather features with a window and lag chosen per series and variable.

    ``specs`` holds (market, item, variable, n, lag). The lag is not a literal
    here, so instead of a window ``lag`` the rows are numbered within each
    series and the banked value of row s is joined to row s + lag: all
    equi-joins, so every series may carry its own spec. The result equals
    :func:`dekad_weather_features` when every series has the same spec.
    """
    w = ordered(DEKAD_SERIES, "anchor_d")
    numbered = series.withColumn("_rn", F.row_number().over(w)).withColumn(
        "station", station_for_month(F.month("anchor_d"), station_by_month))
    chosen = specs.select(*DEKAD_SERIES, "variable", "n", "lag")
    sources = numbered.select(*DEKAD_SERIES, "_rn", "station", "dekad_label").join(chosen, list(DEKAD_SERIES))
    valued = sources.join(
        bank.select("station", "dekad_label", "variable", "n", "value"),
        ["station", "dekad_label", "variable", "n"], "inner",
    ).select(*DEKAD_SERIES, (F.col("_rn") + F.col("lag")).alias("_rn"), "variable", "value")
    wide = valued.groupBy(*DEKAD_SERIES, "_rn").pivot("variable", list(variables)).agg(F.first("value"))
    renamed = wide.select(*DEKAD_SERIES, "_rn", *[F.col(f"`{v}`").alias(f"wx_{v}") for v in variables])
    spliced = numbered.join(renamed, [*DEKAD_SERIES, "_rn"], "left")
    return finish_weather_features(spliced, variables, target_date)
