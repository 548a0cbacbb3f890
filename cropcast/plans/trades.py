"""Jobs over trades by origin and the yearly production table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropcast.operators import regional as rg
from cropcast.plans.common import Job
from cropcast.plans.prices import clean_arrivals
from cropcast.plans.weather import rollup
from cropcast.session import standing_folder
from cropcast.sources.csv_files import production_from_cross_tab, read_two_row_header
from cropcast.sources.parts import read_parts, write_parts

#: Trade ids in one range of the current-trades table: some hundred megabytes of rows.
TRADE_IDS_PER_PART = 1 << 24


def classify_origin_area(spark: SparkSession, root: str) -> DataFrame:
    """Each origin county's producing area and trade count."""
    return rg.origin_area_counts(Job(spark, root, "classify_origin_area").table("origin_trades"))


def monthly_area_volume(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume per month of year and main producing area."""
    return rg.monthly_area_volume(Job(spark, root, "monthly_area_volume").table("origin_trades"))


def seasonal_origin_trade_profile(spark: SparkSession, root: str) -> DataFrame:
    """Each main area's share of the month's traded volume."""
    job = Job(spark, root, "seasonal_origin_trade_profile")
    return rg.area_month_share(rg.monthly_area_volume(job.table("origin_trades")))


def supply_weighted_weather(spark: SparkSession, root: str) -> DataFrame:
    """The dekad weather behind each item's supply, by its areas' shares of the month's volume."""
    job = Job(spark, root, "supply_weighted_weather")
    shares = rg.supply_shares(rg.monthly_area_volume(job.table("origin_trades"), by=["item"]))
    return rg.supply_weighted_weather(shares, rollup(job))


def season_grade_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Traded volume by season, origin province and grade, empty cells 0."""
    return rg.season_grade_matrix(Job(spark, root, "season_grade_matrix").table("origin_trades"))


def production(job: Job) -> DataFrame:
    return rg.production_long(job.table("crop_output"))


def production_long_table(spark: SparkSession, root: str) -> DataFrame:
    """Printed production figures as numbers per province, year and crop."""
    return production(Job(spark, root, "production_long_table"))


def production_from_file(spark: SparkSession, path: str) -> DataFrame:
    """Production figures as numbers from the printed table: a CSV file with a header row of years and one of crops.

    The file may be UTF-8, with or without a byte-order mark, or in the Korean code page.
    """
    return rg.production_long(production_from_cross_tab(read_two_row_header(spark, path)))


def production_share(spark: SparkSession, root: str, yr: int = 2024) -> DataFrame:
    """Each province's share of a season's output in ``yr``."""
    return rg.production_share(production(Job(spark, root, "production_share")), yr)


def top_producers(spark: SparkSession, root: str, yr: int = 2024) -> DataFrame:
    """The five provinces with the largest share of each season's output."""
    return rg.top_producers(rg.production_share(production(Job(spark, root, "top_producers")), yr))


def trade_latest_version(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Upsert the trades in ``root`` into the current-trades table, which later loads continue.

    ``table`` is the table's folder; without it each ``root`` has a standing
    table of its own. The table is kept in ranges of trade ids. As ids rise with
    time, a load rewrites the newest ranges and those of its corrections, and
    leaves the files of all others alone. Returns the whole table.
    """
    table = table or standing_folder(spark, "current_trades_by_range", root)
    trades = Job(spark, root, "trade_latest_version").table("origin_trades")
    part = F.floor(F.col("trade_id") / TRADE_IDS_PER_PART).cast("long").alias("part")
    touched = {r["part"]: None for r in trades.select(part).distinct().toLocalIterator()}
    if touched:
        current = read_parts(spark, table, trades.schema, touched)
        write_parts(rg.upsert_latest_trades(current, trades).select("*", part), table, touched)
    return read_parts(spark, table, trades.schema).select(*rg.TRADE_COLS)


def arrival_trade_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each market's reported arrivals beside the volume of its trade records, per item and day."""
    job = Job(spark, root, "arrival_trade_reconciliation")
    return rg.reconcile_arrivals(clean_arrivals(job), rg.latest_trades(job.table("origin_trades")))


def trade_volume_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of trade volume per area and item."""
    job = Job(spark, root, "trade_volume_quantiles")
    return rg.trade_volume_quantiles(rg.latest_trades(job.table("origin_trades")))
