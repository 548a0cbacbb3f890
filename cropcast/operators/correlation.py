"""Searches for the weather window and lag at which a weather or supply signal tracks price.

Each search is one fan-out and one partial aggregate: the candidate pairs are
generated by an explode (and an equi-join where a calendar shift is needed)
and Pearson r is reduced per cell with combinable co-moment aggregates, so no
series or cell is ever collected into one task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions.areas import station_for_month, stations_of
from cropcast.functions.stats import pair_count, pearson
from cropcast.operators.series import ordered

GRID_LAGS = tuple(range(0, 13))
CALENDAR_LAGS = tuple(range(0, 91))
# Quotes that one task pairs with the weather: each meets thousands of windows and lags.
QUOTES_PER_TASK = 2_000


def lagged_weather(
    quotes: DataFrame,
    bank: DataFrame,
    station_by_month: Mapping[int, str],
    lags: Sequence[int] = GRID_LAGS,
    keys: Sequence[str] = ("market", "item"),
    order: Sequence[str] = ("anchor_d",),
    carry: Sequence[str] = ("price",),
    wanted: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Each quote's ``carry`` columns beside every banked weather window at every lag.

    Lag L pairs row t with the weather spliced into row t-L
    (rows, not dekads, in the order of ``order``). Written the other way round, row s pairs its own
    spliced weather with the quote L rows later, so the leads are taken once
    on the small quote table and the bank join only fans out afterwards; a
    dekad the station did not report contributes no pair and shifts nothing.
    ``wanted`` picks quotes by their carried columns before anything fans out.

    Quotes are few bytes but make thousands of pairs each, so series are dealt
    out by their number of quotes, and stay together for what is worked out
    per series afterwards. The weather goes to every task: it is that of the
    few stations quotes are routed to.
    """
    w = ordered(keys, order)
    quotes = quotes.repartition(2 + quotes.count() // QUOTES_PER_TASK, *keys)
    leads = F.array(*[
        F.struct(F.lit(L).alias("lag"), *((F.col(c) if L == 0 else F.lead(c, L).over(w)).alias(c) for c in carry))
        for L in lags
    ])
    routed = quotes.select(
        *keys, "dekad_label",
        station_for_month(F.month("anchor_d"), station_by_month).alias("station"),
        leads.alias("leads"),
    )
    if wanted is not None:
        routed = routed.withColumn("leads", F.filter("leads", wanted)).filter(F.size("leads") > 0)
    cells = bank.filter(F.col("station").isin(*stations_of(station_by_month))).select(
        "station", "dekad_label", "variable", "n", "value"
    )
    return routed.join(F.broadcast(cells), ["station", "dekad_label"], "inner").select(
        *keys, "variable", "n", "value", F.explode("leads").alias("l")
    ).select(*keys, "variable", "n", "value", "l.*")


def window_lag_grid(
    quotes: DataFrame,
    bank: DataFrame,
    station_by_month: Mapping[int, str],
    lags: Sequence[int] = GRID_LAGS,
    keys: Sequence[str] = ("market", "item"),
    keep_undefined: bool = False,
    order: Sequence[str] = ("anchor_d",),
) -> DataFrame:
    """Pearson r of dekad price against every banked weather window at every lag (see :func:`lagged_weather`)."""
    pairs = lagged_weather(quotes, bank, station_by_month, lags, keys, order)
    grid = (
        pairs.groupBy(*keys, "variable", "n", "lag")
        .agg(pearson("price", "value").alias("corr"), pair_count("price", "value").alias("n_pairs"))
        .select(*keys, "variable", "n", "lag", "corr", F.abs("corr").alias("abs_corr"), "n_pairs")
    )
    return grid if keep_undefined else grid.filter(F.col("corr").isNotNull())


def pair_moments(pairs: DataFrame, keys: Sequence[str], y: str, x: str) -> DataFrame:
    """What has to be kept of each key's pairs to correlate them later, together with others.

    Count, means, sums of squares about the means, and each side's range,
    which tells constant sides for certain.
    """
    return pairs.filter(F.col(y).isNotNull() & F.col(x).isNotNull()).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_pairs"), F.avg(y).alias("mean_y"), F.avg(x).alias("mean_x"),
        F.regr_syy(y, x).alias("syy"), F.regr_sxx(y, x).alias("sxx"), F.regr_sxy(y, x).alias("sxy"),
        *(end(F.col(c)).alias(f"{name}_{side}") for side, c in (("y", y), ("x", x)) for name, end in (("min", F.min), ("max", F.max))))


def correlations_by_year(moments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pearson r of each key in each ``yr`` alone, and in all years so far, from the :func:`pair_moments` of each year.

    No pair is read again. For another range of years, pass their moments
    alone; the last row of a key then covers the range.
    """
    so_far = Window.partitionBy(*keys).orderBy("yr").rowsBetween(Window.unboundedPreceding, 0)
    n, total = F.col("n_pairs"), lambda c: F.sum(c).over(so_far)
    # sums about the first year's means, as sums about zero would lose digits
    dy, dx = (F.col(m) - F.first(m).over(so_far) for m in ("mean_y", "mean_x"))
    shifted = moments.select("*", dy.alias("dy"), dx.alias("dx"))

    def about_mean(s: str, a: str, b: str) -> Column:
        return total(F.col(s) + n * F.col(a) * F.col(b)) - total(n * F.col(a)) * total(n * F.col(b)) / total(n)

    def corr(sxy: Column, sxx: Column, syy: Column, low: Callable, high: Callable) -> Column:
        varied = (low("min_y") < high("max_y")) & (low("min_x") < high("max_x"))
        return F.when(varied, F.try_divide(sxy, F.sqrt(sxx * syy)))

    return shifted.select(
        *keys, "yr",
        corr(F.col("sxy"), F.col("sxx"), F.col("syy"), F.col, F.col).alias("corr_year"), n.alias("n_year"),
        corr(about_mean("sxy", "dx", "dy"), about_mean("sxx", "dx", "dx"), about_mean("syy", "dy", "dy"),
             lambda c: F.min(c).over(so_far), lambda c: F.max(c).over(so_far)).alias("corr_to_date"),
        total(n).alias("n_to_date"))


def calendar_lag_scan(
    prices: DataFrame,
    weather: DataFrame,
    station_by_month: Mapping[int, str],
    lags: Sequence[int] = CALENDAR_LAGS,
    min_rows: int = 31,
    keys: Sequence[str] = ("market", "item", "grade"),
) -> DataFrame:
    """Pearson r of daily price against a station's temperature L calendar days earlier.

    Each price row goes to the station in season for its month and is paired
    with every weather row of that station dated exactly L days before it. A
    lag is kept only with at least ``min_rows`` joined rows.

    For every station and date the temperatures of all lags are gathered
    first, one row each. Price rows then meet them in one join on station and
    date and fan out to the lags behind it, so that neither side is shuffled
    once for each lag.
    """
    stations = stations_of(station_by_month)
    routed = prices.select(
        *keys, "d", "price", station_for_month(F.month("d"), station_by_month).alias("station")
    )
    each_lag = F.explode(F.array(*[F.lit(L) for L in lags])).alias("lag")
    earlier = (
        weather.filter(F.col("station").isin(*stations)).select("station", "d", "temp_avg", each_lag)
        .groupBy("station", F.date_add("d", F.col("lag")).alias("d"))
        .agg(F.collect_list(F.struct("lag", "temp_avg")).alias("earlier"))
    )
    joined = routed.join(earlier, ["station", "d"]).select(*keys, "station", "price", F.inline("earlier"))
    return (
        joined.groupBy(*keys, "station", "lag")
        .agg(
            pearson("price", "temp_avg").alias("corr"),
            F.count(F.lit(1)).alias("n_rows"),
        )
        .filter(F.col("n_rows") >= min_rows)
        .select(*keys, "station", "lag", "corr", F.abs("corr").alias("abs_corr"), "n_rows")
    )


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rnk",
) -> DataFrame:
    """The first ``k`` rows per key in ``order``, numbered from 1.

    ``order`` must end in a tiebreak that makes it total. Spark plans the
    filter on ``row_number`` as a per-partition group limit before the
    window's shuffle, so each task keeps at most ``k`` rows per key.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= k)
