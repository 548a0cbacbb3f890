"""Supply by season, area and province: trades by origin and yearly production."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions import calendar as cal
from cropcast.functions.areas import CHUNCHEON, DAEGWALLYEONG, HAENAM, MAIN_AREAS, classify_origin
from cropcast.functions.stats import printed_number
from cropcast.operators.correlation import top_k
from cropcast.operators.dedupe import latest_per_key
from cropcast.operators.weather import STATION_VARS

TRADE_COLS = (
    "trade_id", "d", "market", "item", "province", "city", "grade", "volume", "ingested_at",
)

# Crops of the production table by growing season: two spring crops, highland
# summer cabbage, open-field autumn and open-field winter cabbage.
CROP_SEASONS: dict[str, str] = {
    "일반봄배추": cal.SPRING,
    "노지봄배추": cal.SPRING,
    "고랭지배추": cal.SUMMER,
    "노지가을배추": cal.AUTUMN,
    "노지겨울배추": cal.WINTER,
}

# Share column of each main area, whose weather station has the area's name.
AREA_SHARES: dict[str, str] = {
    "share_haenam": HAENAM, "share_daegwallyeong": DAEGWALLYEONG, "share_chuncheon": CHUNCHEON,
}

# Province label of the national total row of the production table.
TOTAL_ROW = "계"


def origin_area_counts(trades: DataFrame) -> DataFrame:
    """Each distinct origin county (null is one value), its area and its trade count."""
    return trades.groupBy("city").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "city", classify_origin("city").alias("area"), "n_rows"
    )


def monthly_area_volume(trades: DataFrame, areas: Sequence[str] = MAIN_AREAS, by: Sequence[str] = ()) -> DataFrame:
    """Traded volume and rows per month of year and main producing area, all years pooled.

    ``by`` names columns that are kept apart.
    """
    tagged = trades.select(*by, F.month("d").alias("mon"), classify_origin("city").alias("area"), "volume")
    return (
        tagged.filter(F.col("area").isin(*areas))
        .groupBy(*by, "mon", "area")
        .agg(
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
            F.count(F.lit(1)).alias("n_rows"),
        )
    )


def area_month_share(monthly: DataFrame) -> DataFrame:
    """Each area's share of the month's volume across the main areas."""
    month_total = F.sum("total_volume").over(Window.partitionBy("mon"))
    return monthly.select(
        "mon", "area", "total_volume", F.try_divide(F.col("total_volume"), month_total).alias("share")
    )


def supply_shares(volumes: DataFrame, areas: Mapping[str, str] = AREA_SHARES) -> DataFrame:
    """Each main area's share of an item's volume by month of year, one column per area.

    An area without a positive volume counts as 0; months without any positive
    volume are left out.
    """
    held = [F.greatest(F.coalesce(F.sum(F.when(F.col("area") == area, F.col("total_volume"))), F.lit(0.0)),
                       F.lit(0.0)).alias(share) for share, area in areas.items()]
    total = sum((F.col(share) for share in areas), F.lit(0.0))
    return volumes.groupBy("item", "mon").agg(*held).filter(total > 0).select(
        "item", "mon", *[(F.col(share) / total).alias(share) for share in areas])


def supply_weighted_weather(
    shares: DataFrame, rollup: DataFrame, areas: Mapping[str, str] = AREA_SHARES,
    measures: Sequence[str] = STATION_VARS,
) -> DataFrame:
    """Per item and dekad, the areas' station weather weighted by their share of the month's supply.

    A station without a value is left out of that measure's mean, which is null
    when no station with a share has one.
    """
    by_dekad = rollup.filter(F.col("station").isin(*areas.values())).groupBy("dekad_label", "anchor_d").agg(*[
        F.max(F.when(F.col("station") == area, F.col(m))).alias(f"{m}_{share}")
        for share, area in areas.items() for m in measures])

    def weighted(m: str):
        used = [(F.col(share), F.col(f"{m}_{share}")) for share in areas]
        total = sum((F.coalesce(s * v, F.lit(0.0)) for s, v in used), F.lit(0.0))
        weight = sum((F.when(v.isNotNull(), s).otherwise(0.0) for s, v in used), F.lit(0.0))
        return F.try_divide(total, weight).alias(m)

    return by_dekad.withColumn("mon", F.month("anchor_d")).join(shares, "mon").select(
        "item", "dekad_label", "anchor_d", *areas, *[weighted(m) for m in measures])


def season_grade_matrix(trades: DataFrame) -> DataFrame:
    """Volume by season, origin province and grade, with empty cells as 0.

    Every grade present in the input appears for every province of a season.
    The sums are joined to each season's provinces and all grades, which are
    matched season by season.
    """
    rows = trades.filter(F.col("province").isNotNull() & F.col("grade").isNotNull()).select(
        cal.season_of_month(F.month("d")).alias("season"), "province", "grade", "volume"
    )
    cells = rows.groupBy("season", "province", "grade").agg(F.sum("volume").alias("volume"))
    seasons = F.array(*(cal.season_of_month(F.lit(month)) for month in (1, 4, 7, 10)))
    grades = cells.select("grade").distinct().select(F.explode(seasons).alias("season"), "grade")
    places = cells.select("season", "province").distinct().join(grades, "season")
    return places.join(cells, ["season", "province", "grade"], "left").select(
        "season", "province", "grade", F.coalesce("volume", F.lit(0.0)).alias("volume"))


def production_long(crop_output: DataFrame) -> DataFrame:
    """Printed production figures as numbers; unreadable text counts as 0."""
    return crop_output.select("province", "yr", "crop", printed_number("tons_text").alias("tons"))


def production_share(
    production: DataFrame, yr: int = 2024, crop_seasons: Mapping[str, str] = CROP_SEASONS
) -> DataFrame:
    """Each province's share of a season's output in one year, total row excluded.

    A season whose total is not positive has no rows.
    """
    season = None
    for crop, s in crop_seasons.items():
        cond = F.col("crop") == crop
        season = F.when(cond, F.lit(s)) if season is None else season.when(cond, F.lit(s))
    per_province = (
        production.filter((F.col("yr") == yr) & ~F.col("province").eqNullSafe(TOTAL_ROW))
        .withColumn("season", season)
        .filter(F.col("season").isNotNull())
        .groupBy("season", "province")
        .agg(F.sum("tons").alias("tons"))
    )
    total = F.sum("tons").over(Window.partitionBy("season"))
    return (
        per_province.withColumn("_total", total)
        .filter(F.col("_total") > 0)
        .select("season", "province", "tons", (F.col("tons") / F.col("_total")).alias("share"))
    )


def top_producers(shares: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` provinces with the largest positive share of each season."""
    return top_k(
        shares.filter(F.col("share") > 0), ["season"],
        [F.col("share").desc(), F.col("province").asc()], k,
    ).select("season", "rnk", "province", "tons", "share")


def latest_trades(trades: DataFrame) -> DataFrame:
    """One current row per trade id: the latest ingested version.

    Different rows sharing the latest ``ingested_at`` are resolved by
    comparing the whole row, which keeps the result independent of load
    order and batching.
    """
    values = [c for c in TRADE_COLS if c != "trade_id"]
    return latest_per_key(
        trades, ["trade_id"], ["ingested_at", "d", "market", "item", "province", "city",
                               "grade", "volume"], values,
    ).select(*TRADE_COLS)


def upsert_latest_trades(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge incoming trades into the current-trades table by trade id.

    A row older than the stored version loses; loading the same rows again
    changes nothing.
    """
    return latest_trades(current.select(*TRADE_COLS).unionByName(incoming.select(*TRADE_COLS)))


def reconcile_arrivals(arrivals: DataFrame, latest: DataFrame) -> DataFrame:
    """Reported arrivals against traded volume, both in tonnes, per market, item and day found in either.

    Returns are negative trades and lower the traded volume. A side is null
    where it has no row or no volume, and ``found_in`` says which sides have
    rows. Trades are summed before they are joined, so a market with very many
    of them is one row by then.
    """
    keys = ["market", "item", "d"]
    traded = latest.groupBy(*keys).agg(
        (F.sum("volume") / 1000).alias("traded_t"), F.count(F.lit(1)).alias("n_trades"))
    reported = arrivals.select(*keys, F.col("volume").alias("arrival_t"), F.lit(True).alias("reported"))
    return reported.join(traded, keys, "full").select(
        *keys, "arrival_t", "traded_t", (F.col("arrival_t") - F.col("traded_t")).alias("gap_t"),
        F.coalesce("n_trades", F.lit(0)).alias("n_trades"),
        F.when(F.col("n_trades").isNull(), "arrivals").when(F.col("reported"), "both").otherwise("trades").alias("found_in"))


def trade_volume_quantiles(
    latest: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000
) -> DataFrame:
    """Approximate quantiles of trade volume per producing area and item.

    ``percentile_approx`` keeps a mergeable sketch per group, so even an area
    holding a large share of trades is summarised map-side; with accuracy
    10,000 each value's rank is within n/10,000 of the exact rank and is one
    of the group's volumes.
    """
    rows = latest.filter(F.col("volume").isNotNull()).select(
        classify_origin("city").alias("area"), "item", "volume"
    )
    agg = rows.groupBy("area", "item").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("volume", list(quantiles), accuracy).alias("_q"),
    )
    names = [f"q{round(q * 100):d}" for q in quantiles]
    return agg.select("area", "item", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def area_dekad_volume(latest: DataFrame) -> DataFrame:
    """Volume and trades per producing area, item and dekad of the trade date."""
    return (
        latest.select(
            classify_origin("city").alias("area"), "item",
            cal.dekad_label("d").alias("dekad_label"), "trade_id", "volume",
        )
        .groupBy("area", "item", "dekad_label")
        .agg(
            F.coalesce(F.sum("volume"), F.lit(0.0)).alias("total_volume"),
            F.count(F.lit(1)).alias("n_trades"),
        )
    )
