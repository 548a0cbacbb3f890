"""Jobs over the daily price and arrival feeds.

Each public function takes a session and the folder holding the feeds and
returns the job's result table. Jobs that store a table return the stored
copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cropcast.functions.areas import THREE_STATION_MONTHS
from cropcast.operators import market as mk
from cropcast.operators.correlation import calendar_lag_scan, top_k
from cropcast.operators.decompose import seasonal_decompose
from cropcast.operators.weather import CUMULATIVE_COLS, join_season_totals, require_one_row_per_station_day, trim_station
from cropcast.plans.common import Job
from cropcast.plans.weather import cleaned_regional

SERIES = list(mk.PRICE_SERIES)
TRAIN_START, TRAIN_END = "2018-01-01", "2024-12-31"
TEST_START, TEST_END = "2025-01-01", "2025-12-31"


def clean_prices(job: Job) -> DataFrame:
    return mk.clean_daily_prices(job.table("price_daily"))


def clean_arrivals(job: Job) -> DataFrame:
    return mk.clean_daily_arrivals(job.table("arrival_daily"))


def joined_daily(job: Job) -> DataFrame:
    return mk.price_volume_join(clean_prices(job), clean_arrivals(job))


def clean_daily_prices(spark: SparkSession, root: str) -> DataFrame:
    """Collapse repeated price deliveries to one quote per series and day, and store it.

    Reports how many input rows were dropped, and how many of those were
    exact repeats of a record.
    """
    job = Job(spark, root, "clean_daily_prices")
    raw = job.table("price_daily")
    stored = job.write(clean_prices(job), "clean_prices")
    counts = raw.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("price_id").alias("records")).first()
    kept = stored.count()
    job.report(rows_in=counts["rows"], rows_kept=kept, rows_dropped=counts["rows"] - kept,
               dropped_as_repeats=counts["rows"] - counts["records"])
    return stored


def clean_daily_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Collapse repeated arrival deliveries to one row per market, item and day, and store it."""
    job = Job(spark, root, "clean_daily_arrivals")
    return job.write(clean_arrivals(job), "clean_arrivals")


def price_volume_join(spark: SparkSession, root: str) -> DataFrame:
    """Store clean prices beside the same market's, item's and day's clean arrivals."""
    job = Job(spark, root, "price_volume_join")
    return job.write(joined_daily(job), "daily_price_volume")


def daily_price_lags(spark: SparkSession, root: str) -> DataFrame:
    """Price 1 and 7 rows back and 7 rows ahead within each clean daily series."""
    return mk.daily_price_lags(clean_prices(Job(spark, root, "daily_price_lags")))


def daily_price_moving_averages(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7- and 30-row mean price of each clean daily series."""
    return mk.daily_moving_averages(clean_prices(Job(spark, root, "daily_price_moving_averages")))


def price_volume_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r between daily price and arrival volume per series."""
    return mk.price_volume_correlation(joined_daily(Job(spark, root, "price_volume_correlation")))


def price_volume_lag_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Price against volume shifted by -7..7 rows, per series."""
    return mk.price_volume_lag_correlation(joined_daily(Job(spark, root, "price_volume_lag_correlation")))


def most_negative_volume_lag(spark: SparkSession, root: str) -> DataFrame:
    """The volume lag whose correlation with price is most negative, per series."""
    job = Job(spark, root, "most_negative_volume_lag")
    return mk.most_negative_lag(mk.price_volume_lag_correlation(joined_daily(job)))


def series_coverage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows and date span of each clean daily series, overall and per split."""
    job = Job(spark, root, "series_coverage_profile")
    return mk.coverage_profile(clean_prices(job), TEST_START, TEST_END)


def price_seasonal_decompose(spark: SparkSession, root: str) -> DataFrame:
    """Trend, yearly seasonal and residual parts of each clean daily price series."""
    job = Job(spark, root, "price_seasonal_decompose")
    return seasonal_decompose(clean_prices(job), SERIES, "d", "price", period=365, smooth=30)


def regional_weather(job: Job) -> DataFrame:
    """The station-id weather feed with names trimmed and identical rows collapsed."""
    return trim_station(job.table("weather_obs")).dropDuplicates()


def regional_temperature_lag_scan(spark: SparkSession, root: str) -> DataFrame:
    """Daily price against the in-season station's temperature 0-90 days earlier."""
    job = Job(spark, root, "regional_temperature_lag_scan")
    return calendar_lag_scan(clean_prices(job), regional_weather(job), THREE_STATION_MONTHS)


def top_lags_per_station(spark: SparkSession, root: str) -> DataFrame:
    """The five strongest temperature lags per series and station."""
    job = Job(spark, root, "top_lags_per_station")
    scan = calendar_lag_scan(clean_prices(job), regional_weather(job), THREE_STATION_MONTHS)
    keys = [*SERIES, "station"]
    return top_k(
        scan.filter(F.col("corr").isNotNull()), keys,
        [F.col("abs_corr").desc(), F.col("lag").asc()], 5,
    ).select(*keys, "rnk", "lag", "corr", "abs_corr")


# --- daily forecast features -------------------------------------------------

def daily_features(job: Job) -> DataFrame:
    return mk.daily_forecast_features(joined_daily(job))


def split_labels(features: DataFrame, purge: bool = False) -> DataFrame:
    """Train, test or none by the feature date, with each series' split counts.

    The last training rows' targets are prices of the test period. With
    ``purge``, which takes a column ``target_d``, these rows are in neither
    split, so nothing learned in training has seen the test period.

    The counts are unordered windows over the series, which reuse the
    partitioning of the feature windows: no extra shuffle or join.
    """
    d = F.col("d")
    split = (
        F.when(d.between(F.lit(TRAIN_START).cast("date"), F.lit(TRAIN_END).cast("date")), F.lit("train"))
        .when(d.between(F.lit(TEST_START).cast("date"), F.lit(TEST_END).cast("date")), F.lit("test"))
        .otherwise(F.lit("none"))
    )
    if purge:
        split = F.when((F.col("target_d") >= F.lit(TEST_START).cast("date")) & (split == "train"), F.lit("none")).otherwise(split)
    whole = Window.partitionBy(*SERIES)
    labelled = features.withColumn("split", split)
    return labelled.withColumn(
        "n_train", F.count_if(F.col("split") == "train").over(whole)
    ).withColumn("n_test", F.count_if(F.col("split") == "test").over(whole))


def daily_forecast_features(spark: SparkSession, root: str) -> DataFrame:
    """Seven-rows-ahead target and nine daily features from the joined daily table."""
    return daily_features(Job(spark, root, "daily_forecast_features"))


def features_with_weather(job: Job, station_by_month=THREE_STATION_MONTHS) -> DataFrame:
    """The daily features, each row with the trailing weather totals of the station in season."""
    clean = cleaned_regional(job)
    require_one_row_per_station_day(clean)
    joined = join_season_totals(daily_features(job), clean, station_by_month)
    return joined.select(*SERIES, "d", "source_station", "target", *mk.DAILY_FEATURES, *CUMULATIVE_COLS)


def daily_features_with_weather(spark: SparkSession, root: str) -> DataFrame:
    """The training table of daily forecasts that use weather, stored."""
    job = Job(spark, root, "daily_features_with_weather")
    return job.write(features_with_weather(job), "training_table")


def forecast_split_labels(spark: SparkSession, root: str) -> DataFrame:
    """Each daily feature row labelled train (2018-2024), test (2025) or none."""
    job = Job(spark, root, "forecast_split_labels")
    return split_labels(daily_features(job)).select(*SERIES, "d", "split", "n_train", "n_test")


def standardized(labelled: DataFrame, features=mk.DAILY_FEATURES) -> DataFrame:
    """Long-form z-scores with each series' training mean and population deviation.

    The statistics are unordered windows over the series, computed on the
    wide rows before they are stacked, so they reuse the series partitioning
    and need neither an aggregate shuffle nor a join back.
    """
    rows = labelled.filter(F.col("split") != "none")
    whole = Window.partitionBy(*SERIES)
    train = F.col("split") == "train"
    cells = []
    for f in features:
        x = F.col(f).cast("double")
        mean = F.avg(F.when(train, x)).over(whole)
        sd = F.stddev_pop(F.when(train, x)).over(whole)
        z = (x - mean) / F.when(sd == 0, F.lit(1.0)).otherwise(sd)
        cells.append(F.struct(F.lit(f).alias("feature"), z.alias("z")))
    has_train = F.count_if(train).over(whole) > 0
    scored = rows.select(*SERIES, "d", "split", has_train.alias("_has_train"), F.array(*cells).alias("_z"))
    return (
        scored.filter("_has_train")
        .select(*SERIES, "d", "split", F.explode("_z").alias("u"))
        .select(*SERIES, "d", "split", "u.feature", "u.z")
    )


def standardize_features(spark: SparkSession, root: str) -> DataFrame:
    """Daily features z-scored per series with training mean and population deviation."""
    job = Job(spark, root, "standardize_features")
    return standardized(split_labels(daily_features(job)))


def assemble_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The nine daily features of each row packed in a fixed order, with the label."""
    job = Job(spark, root, "assemble_feature_vectors")
    f = daily_features(job)
    return f.select(
        *SERIES, "d",
        F.array(*[F.col(c).cast("double") for c in mk.DAILY_FEATURES]).alias("features"),
        F.col("target").alias("label"),
    )
