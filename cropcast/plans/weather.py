"""Jobs over the station weather feeds, and the weather-against-price searches."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.functions.areas import TWO_STATION_MONTHS, stations_of
from cropcast.operators import weather as wx
from cropcast.operators.correlation import correlations_by_year, lagged_weather, pair_moments, top_k, window_lag_grid
from cropcast.operators.dekads import (
    DEKAD_SERIES,
    WEATHER_SPEC,
    dekad_series,
    dekad_weather_features,
    dekad_weather_features_per_series,
    quote_dates,
    spec_table_of,
    uniform_spec,
)
from cropcast.plans.common import Job
from cropcast.session import standing_folder
from cropcast.sources.csv_files import file_formats, find_files, missing_columns, read_csv_any_encoding
from cropcast.sources.parts import current_parts, read_parts, write_parts
from cropcast.sources.tables import SCHEMAS

GRID_AFTER_YEAR = 2018
#: Forecasts are tested on this year, so nothing that feeds them may look at it.
TEST_YEAR = 2025
#: A cell of the window-and-lag grid, and what is stored of each of its years.
CELL = ("market", "item", "variable", "n", "lag")
YEAR_MOMENTS = (
    "market string, item string, variable string, n int, lag int, yr int, n_pairs long, mean_y double, mean_x double, "
    "syy double, sxx double, sxy double, min_y double, max_y double, min_x double, max_x double")


def valid_station_days(job: Job) -> DataFrame:
    valid, _bad = wx.split_station_dates(job.table("station_daily"))
    return valid


def rollup(job: Job) -> DataFrame:
    return wx.station_dekad_rollup(valid_station_days(job))


def routed_rollup(job: Job) -> DataFrame:
    """The rollup of the stations that quotes are routed to; the others aren't read."""
    return rollup(job).filter(F.col("station").isin(*stations_of(TWO_STATION_MONTHS)))


def dekad_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Calendar parts, dekad and season of every observed weather date."""
    return wx.dekad_calendar(valid_station_days(Job(spark, root, "dekad_calendar")))


def station_dekad_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Daily station weather rolled up to dekads; rows with unreadable dates quarantined."""
    job = Job(spark, root, "station_dekad_rollup")
    valid, bad = wx.split_station_dates(job.table("station_daily"))
    quarantined = job.write(bad, "quarantine").count()
    job.report(quarantined_rows=quarantined)
    return job.write(wx.station_dekad_rollup(valid), "station_dekad_rollup")


def station_files_rollup(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Daily station weather from CSV files, one or more stations each, rolled up to dekads.

    ``paths`` names files or folders. Encodings and column orders may differ
    from file to file, and columns may be missing. Stored beside the result:
    each file's encoding, rows and missing columns, and the rows whose date
    can't be read. Listed files that don't exist are reported and left out.
    """
    job = Job(spark, "", "station_files_rollup")
    schema = SCHEMAS["station_daily"]
    found, absent = find_files(spark, paths)
    formats = file_formats(spark, found) if found else []
    rows = job.write(read_csv_any_encoding(spark, found, schema, formats), "rows")
    counts = rows.groupBy("source_file").agg(F.count("*").alias("n_rows"))
    files = missing_columns(spark, formats, schema)
    decoded = counts.withColumn("source_file", F.url_decode(F.replace("source_file", F.lit("+"), F.lit("%2B"))))
    job.write(files.join(decoded, "source_file", "left").withColumn("n_rows", F.coalesce("n_rows", F.lit(0))), "files")
    valid, bad = wx.split_station_dates(rows.drop("source_file"))
    quarantined = job.write(bad, "quarantine").count()
    job.report(files=f"{job.out}/files", absent_files=absent, quarantined_rows=quarantined)
    return job.write(wx.station_dekad_rollup(valid), "station_dekad_rollup")


def dekad_weather_bank(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 1- to 30-dekad windows of seven variables per station, stored per station."""
    job = Job(spark, root, "dekad_weather_bank")
    bank = wx.dekad_weather_bank(rollup(job))
    return job.write(bank, "bank", partition_by=["station"]).select(
        "region", "station", "dekad_label", "anchor_d", "variable", "n", "value"
    )


def dekad_weather_bank_wide(spark: SparkSession, root: str) -> DataFrame:
    """The window bank in its export shape, one column per variable and window, stored."""
    job = Job(spark, root, "dekad_weather_bank_wide")
    return job.write(wx.dekad_weather_bank_wide(rollup(job)), "bank_wide")


def cleaned_regional(job: Job) -> DataFrame:
    clean, _nulls = wx.clean_regional_weather(job.table("weather_obs"))
    return clean


def clean_regional_weather(spark: SparkSession, root: str) -> DataFrame:
    """Clean the station-id feed, report its null cells, validate and store it."""
    job = Job(spark, root, "clean_regional_weather")
    clean, nulls = wx.clean_regional_weather(job.table("weather_obs"))
    per_column = {r["column_name"]: r["null_cells"] for r in nulls.collect()}
    job.report(null_cells_before_fill=sum(per_column.values()), null_cells_by_column=per_column)
    wx.require_one_row_per_station_day(clean)
    return job.write(clean, "clean_weather")


def cumulative_weather(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 7- to 120-row totals of four measures per station, stored."""
    job = Job(spark, root, "cumulative_weather")
    clean = cleaned_regional(job)
    wx.require_one_row_per_station_day(clean)
    return job.write(wx.cumulative_weather(clean), "cumulative_weather")


def weather_gap_repair(spark: SparkSession, root: str) -> DataFrame:
    """Each missing daily temperature, sunshine and radiation, estimated from the other stations.

    Stored beside the result: the daily weather with its gaps filled. The mean
    absolute error of such estimates for known values is reported per measure.
    """
    job = Job(spark, root, "weather_gap_repair")
    both = job.write(wx.estimate_from_other_stations(job.table("weather_obs")), "estimates")
    job.write(both.select("station", "d", *(
        F.coalesce(f"{m}.observed", f"{m}.estimate").alias(m) for m in wx.REPAIRED)), "filled_weather")
    errors = both.agg(*(F.avg(F.abs(F.col(f"{m}.observed") - F.col(f"{m}.estimate"))).alias(m) for m in wx.REPAIRED)).first()
    job.report(mean_absolute_error=errors.asDict())
    cells = F.inline(F.array(*(F.struct(
        F.lit(m).alias("measure"), *(F.col(f"{m}.{c}") for c in ("observed", "estimate", "n_stations"))) for m in wx.REPAIRED)))
    return both.select("station", "d", cells).filter(F.col("observed").isNull()).select(
        "station", "d", "measure", F.col("estimate").alias("value"), "n_stations")


def weather_null_count(spark: SparkSession, root: str) -> DataFrame:
    """Missing cells per column of the raw station-id feed."""
    return wx.null_cells(Job(spark, root, "weather_null_count").table("weather_obs"))


def station_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Stations of the station-id feed with their row counts and date span."""
    return wx.station_row_counts(Job(spark, root, "station_row_counts").table("weather_obs"))


def split_weather_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Store the cleaned station-id weather in one folder per path-safe station key.

    The write is partitioned by key without first shuffling rows by key, so a
    station holding most of the rows does not funnel into one task. Returns
    what each station contributed, counted from the stored folders.
    """
    job = Job(spark, root, "split_weather_by_station")
    clean = cleaned_regional(job)
    wx.require_one_row_per_station_day(clean)
    keyed = clean.withColumn("station_key", wx.station_key())
    stored = job.write(keyed, "by_station", partition_by=["station_key"])
    return stored.groupBy("station", "station_key").agg(F.count(F.lit(1)).alias("n_rows"))


def station_weather_validation(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the daily station feed failing each input rule, per station."""
    return wx.station_weather_checks(Job(spark, root, "station_weather_validation").table("station_daily"))


# --- dekad quotes spliced with weather ---------------------------------------

def quotes(job: Job) -> DataFrame:
    good, _bad = quote_dates(job.table("dekad_quotes"))
    return good


def seasonal_station_join(spark: SparkSession, root: str) -> DataFrame:
    """Each dekad quote with the same-dekad weather of the station in season."""
    job = Job(spark, root, "seasonal_station_join")
    q = quotes(job).select("market", "item", "dekad_label", "anchor_d", "price")
    spliced = wx.seasonal_station_join(q, routed_rollup(job), TWO_STATION_MONTHS)
    return spliced.select(
        "market", "item", "dekad_label", "anchor_d", "price", "source_station", *wx.STATION_VARS
    )


def station_handover_check(spark: SparkSession, root: str) -> DataFrame:
    """Quote rows per series and routed station, with and without that station's weather."""
    job = Job(spark, root, "station_handover_check")
    spliced = wx.seasonal_station_join(quotes(job), routed_rollup(job), TWO_STATION_MONTHS)
    return wx.station_handover_counts(spliced)


def grid(job: Job, variables=wx.STATION_VARS, windows=wx.BANK_WINDOWS, lags=None,
         keep_undefined: bool = False, bank: DataFrame | None = None,
         before_year: int | None = None) -> DataFrame:
    """The window-and-lag grid over quotes after the cut-off year and, if given, before ``before_year``.

    Identical quotes count once. Different quotes for one dekad all count,
    ordered by their prices.
    """
    q = quotes(job).filter(F.year("anchor_d") > GRID_AFTER_YEAR)
    if before_year is not None:
        q = q.filter(F.year("anchor_d") < before_year)
    q = dekad_series(q, validate=False)
    if bank is None:
        bank = wx.dekad_weather_bank(rollup(job), windows, variables)
    kwargs = {} if lags is None else {"lags": lags}
    return window_lag_grid(q, bank, TWO_STATION_MONTHS, order=("anchor_d", "price", "prev_year", "normal_price"), keep_undefined=keep_undefined, **kwargs)


def weather_window_lag_grid(spark: SparkSession, root: str) -> DataFrame:
    """Dekad price after 2018 against 7 variables x 30 windows x 13 lags, per series."""
    return grid(Job(spark, root, "weather_window_lag_grid"))


def inputs_by_year(quoted: DataFrame, days: DataFrame) -> dict[int, str]:
    """For each year with quotes, a digest of all quotes and station days up to its end, in any order."""
    def hashed(df: DataFrame, date: str) -> DataFrame:
        return df.select(F.year(date).alias("yr"), F.xxhash64(F.lit(date), *df.columns).cast("decimal(38,0)").alias("h"))

    rows = hashed(quoted, "anchor_d").union(hashed(days, "d")).groupBy("yr").agg(F.sum("h").alias("h")).orderBy("yr").collect()
    years = {r["yr"] for r in quoted.select(F.year("anchor_d").alias("yr")).distinct().collect()}
    digest, marks = hashlib.sha256(), {}
    for r in rows:
        digest.update(f"{r['yr']}:{r['h']};".encode())
        if r["yr"] in years:
            marks[r["yr"]] = digest.hexdigest()
    return marks


def weather_correlation_by_year(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The window-and-lag grid for each year alone and for all years up to it.

    What each year adds to a cell is stored in ``table`` (without it, in a
    standing table of each ``root``). A later run works out only years that are
    new or whose inputs, or those of a year before, have changed.
    """
    job = Job(spark, root, "weather_correlation_by_year")
    table = table or standing_folder(spark, job.name, root)
    quoted = dekad_series(quotes(job).filter(F.year("anchor_d") > GRID_AFTER_YEAR), validate=False).withColumn("yr", F.year("anchor_d"))
    days = valid_station_days(job).filter(F.col("station").isin(*stations_of(TWO_STATION_MONTHS)))
    marks, held = inputs_by_year(quoted, days), current_parts(spark, table)
    changed = {yr: mark for yr, mark in marks.items() if yr not in held or held[yr].mark != mark}
    if changed:
        pairs = lagged_weather(
            quoted, wx.dekad_weather_bank(wx.station_dekad_rollup(days)), TWO_STATION_MONTHS,
            order=("anchor_d", "price", "prev_year", "normal_price"), carry=("price", "yr"),
            wanted=lambda quote: quote["yr"].isin(*changed))
        moments = pair_moments(pairs, [*CELL, "yr"], "price", "value")
        write_parts(moments.withColumn("part", F.col("yr").cast("long")), table, changed)
    stored = read_parts(spark, table, YEAR_MOMENTS, marks)
    return correlations_by_year(stored, CELL)


def top_weather_correlations(spark: SparkSession, root: str) -> DataFrame:
    """The ten strongest cells of the window-and-lag grid per series."""
    g = grid(Job(spark, root, "top_weather_correlations"))
    order = [F.col("abs_corr").desc(), F.col("variable"), F.col("n"), F.col("lag")]
    return top_k(g, ["market", "item"], order, 10).select(
        "market", "item", "rnk", "variable", "n", "lag", "corr", "abs_corr"
    )


def best_spec(g: DataFrame) -> DataFrame:
    order = [F.col("abs_corr").desc(), F.col("n"), F.col("lag")]
    return top_k(g, ["market", "item", "variable"], order, 1).select(
        "market", "item", "variable", "n", "lag", "corr", "abs_corr"
    )


def best_weather_spec(spark: SparkSession, root: str) -> DataFrame:
    """Per series and variable, the window and lag with the strongest correlation."""
    return best_spec(grid(Job(spark, root, "best_weather_spec")))


def dekad_temp_price_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Dekad price against the in-season station's 3-dekad mean temperature 3 dekads earlier."""
    job = Job(spark, root, "dekad_temp_price_correlation")
    cell = grid(job, variables=["temp_avg"], windows=[3], lags=[3], keep_undefined=True)
    return cell.filter(F.col("n_pairs") > 0).select("market", "item", "corr", "n_pairs")


def weather_features(job: Job, spec: Mapping[str, tuple[int, int]]) -> DataFrame:
    series = dekad_series(quotes(job))
    return dekad_weather_features(series, routed_rollup(job), spec, TWO_STATION_MONTHS)


def dekad_weather_features_by_spec(spark: SparkSession, root: str) -> DataFrame:
    """Price and weather features, each variable at its own window and lag."""
    return weather_features(Job(spark, root, "dekad_weather_features_by_spec"), WEATHER_SPEC)


def dekad_weather_features_uniform(spark: SparkSession, root: str, n: int = 3, lag: int = 3) -> DataFrame:
    """Price and weather features with one window and lag for all variables."""
    return weather_features(Job(spark, root, "dekad_weather_features_uniform"), uniform_spec(n, lag))


def discovered_specs(series: DataFrame, g: DataFrame, fallback=WEATHER_SPEC) -> DataFrame:
    """Each series' best window and lag per variable from the grid; the preset where none is defined."""
    keys = [*DEKAD_SERIES, "variable"]
    best = best_spec(g).select(*keys, F.col("n").alias("_n"), F.col("lag").alias("_lag"))
    return spec_table_of(series, fallback).join(best, keys, "left").select(
        *keys, F.coalesce("_n", "n").alias("n"), F.coalesce("_lag", "lag").alias("lag"))


def dekad_weather_features_discovered(spark: SparkSession, root: str) -> DataFrame:
    """Weather features with each series' own best window and lag, found by the grid.

    The bank is stored once and serves both the search and the features. The
    search sees no quotes of the test year.
    """
    job = Job(spark, root, "dekad_weather_features_discovered")
    bank = job.write(wx.dekad_weather_bank(routed_rollup(job)), "bank")
    series = dekad_series(quotes(job))
    specs = job.write(discovered_specs(series, grid(job, bank=bank, before_year=TEST_YEAR)), "specs")
    return dekad_weather_features_per_series(series, bank, specs, TWO_STATION_MONTHS)
