"""Station weather: validation, dekad rollup, window banks and cumulative totals."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cropcast.functions import calendar as cal
from cropcast.functions.areas import station_for_month, stations_of
from cropcast.functions.stats import trimmed
from cropcast.operators.dedupe import ValidationError, conflicting_keys
from cropcast.operators.series import ordered

# Variables of the daily station feed: the first four are averaged over a
# dekad, the last three summed.
DEKAD_MEAN_VARS = ("temp_avg", "temp_max", "temp_min", "humidity")
DEKAD_SUM_VARS = ("rain", "sunshine", "radiation")
STATION_VARS = DEKAD_MEAN_VARS + DEKAD_SUM_VARS

# In the window bank temperatures are averaged over the window and every other
# variable, humidity included, is summed.
BANK_MEAN_VARS = ("temp_avg", "temp_max", "temp_min")
BANK_WINDOWS = tuple(range(1, 31))

# Measures of the station-id feed and the windows of their trailing totals.
REGIONAL_MEASURES = ("temp_avg", "rain", "sunshine", "radiation")
CUMULATIVE_WINDOWS = (7, 14, 30, 60, 90, 120)
CUMULATIVE_COLS = tuple(f"{m}_{n}" for m in REGIONAL_MEASURES for n in CUMULATIVE_WINDOWS)


#: Measures whose gaps can be filled from other stations, and those that may be negative. A missing rain mostly means none.
REPAIRED = ("temp_avg", "sunshine", "radiation")
BELOW_ZERO = ("temp_avg", "temp_max", "temp_min")


def split_station_dates(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Daily station rows with a parsed date ``d``, and the rows whose date does not parse."""
    parsed = raw.withColumn("d", cal.compact_date("obs_date"))
    return parsed.filter(F.col("d").isNotNull()), parsed.filter(F.col("d").isNull()).drop("d")


DAY_FIELDS = ("obs_date", "region", "d", *STATION_VARS)


def dekad_day_sets(valid: DataFrame) -> DataFrame:
    """Per station and dekad, the set of its distinct daily rows.

    One shuffle: ``collect_set`` combines map-side, removes repeated rows on
    the way, and holds at most a few rows per day, so a dekad's set stays
    small however many copies of a day arrive.
    """
    return valid.groupBy(
        "station", cal.dekad_label("d").alias("dekad_label"), cal.anchor_date("d").alias("anchor_d")
    ).agg(F.collect_set(F.struct(*[F.col(c) for c in DAY_FIELDS])).alias("days"))


def rollup_day_sets(sets: DataFrame) -> DataFrame:
    """Dekad values from each station-dekad's set of distinct daily rows.

    Means and sums skip null days; sums of a dekad with no value are 0.
    ``region`` is the station's region on its earliest day, found by a window
    over the station's dekads.
    """
    days = F.col("days")

    def present(v):
        return F.filter(days, lambda x: x[v].isNotNull())

    def total(v):
        return F.aggregate(present(v), F.lit(0.0), lambda acc, x: acc + x[v])

    values = [
        F.when(F.size(present(v)) > 0, total(v) / F.size(present(v))).alias(v) for v in DEKAD_MEAN_VARS
    ] + [total(v).alias(v) for v in DEKAD_SUM_VARS]
    first_day = F.array_min(F.transform(days, lambda x: F.struct(x["d"].alias("d"), x["region"].alias("r"))))
    per_dekad = sets.select(
        "station", "dekad_label", "anchor_d", *values,
        F.size(F.array_distinct(F.transform(days, lambda x: x["d"]))).cast("bigint").alias("n_days"),
        first_day.alias("_first"),
    )
    region = F.min("_first").over(Window.partitionBy("station"))["r"]
    return per_dekad.select(
        region.alias("region"), "station", "dekad_label", "anchor_d", *STATION_VARS, "n_days"
    )


def station_dekad_rollup(valid: DataFrame) -> DataFrame:
    """Daily station weather to one row per station and dekad.

    Identical repeated rows count once. Temperatures and humidity are means of
    the non-null daily values (null when none); rain, sunshine and radiation
    are sums (0 when none). Partial dekads are kept. ``region`` is the
    station's region on its earliest valid date.
    """
    return rollup_day_sets(dekad_day_sets(valid))


def dekad_weather_bank(
    rollup: DataFrame,
    windows: Sequence[int] | Mapping[str, Sequence[int]] = BANK_WINDOWS,
    variables: Sequence[str] = STATION_VARS,
) -> DataFrame:
    """Trailing windows of 1..n dekad rows per station and variable, in long form.

    A window of n covers the current dekad row and the n-1 rows before it
    that exist. Temperatures take the mean of the window's non-null values;
    the other variables their sum. Null when the window has no value.
    ``windows`` may map each variable to its own window sizes, so a feature
    table computes only the frames it uses.
    """
    if isinstance(windows, Mapping):
        variables = [v for v in variables if v in windows]
        wanted = {v: sorted(set(windows[v])) for v in variables}
    else:
        wanted = {v: sorted(set(windows)) for v in variables}
    all_n = sorted({n for ns in wanted.values() for n in ns})
    long = rollup.select(
        "region", "station", "dekad_label", "anchor_d",
        F.explode(F.array(*[
            F.struct(F.lit(v).alias("variable"), F.col(v).cast("double").alias("x"))
            for v in variables
        ])).alias("u"),
    ).select("region", "station", "dekad_label", "anchor_d", "u.variable", "u.x")
    w = ordered(["station", "variable"], "anchor_d")
    is_mean = F.col("variable").isin(*BANK_MEAN_VARS)
    cells = []
    for n in all_n:
        frame = w.rowsBetween(-(n - 1), 0)
        total, count = F.sum("x").over(frame), F.count("x").over(frame)
        value = F.when(count > 0, F.when(is_mean, total / count).otherwise(total))
        cells.append(F.struct(F.lit(n).alias("n"), value.alias("value")))
    banked = (
        long.select("region", "station", "dekad_label", "anchor_d", "variable",
                    F.array(*cells).alias("_cells"))
        .select("region", "station", "dekad_label", "anchor_d", "variable",
                F.explode("_cells").alias("c"))
        .select("region", "station", "dekad_label", "anchor_d", "variable", "c.n", "c.value")
    )
    if isinstance(windows, Mapping) or len(set(map(tuple, wanted.values()))) > 1:
        keep = None
        for v, ns in wanted.items():
            cond = (F.col("variable") == v) & F.col("n").isin(*ns)
            keep = cond if keep is None else keep | cond
        banked = banked.filter(keep)
    return banked


def seasonal_station_join(
    quotes: DataFrame,
    rollup: DataFrame,
    station_by_month: Mapping[int, str],
    weather_cols: Sequence[str] = STATION_VARS,
) -> DataFrame:
    """Each quote row with the same-dekad weather of the station in season.

    The station is chosen by the month of the quote's anchor date. The join
    is a left join: a dekad the station did not report leaves the weather
    null and the quote row stays.
    """
    routed = quotes.withColumn(
        "source_station", station_for_month(F.month("anchor_d"), station_by_month)
    )
    weather = rollup.select(
        F.col("station").alias("source_station"), "dekad_label",
        *weather_cols, F.lit(True).alias("_matched"),
    )
    return routed.join(weather, ["source_station", "dekad_label"], "left")


def station_handover_counts(spliced: DataFrame) -> DataFrame:
    """Quote rows per series and routed station, with and without weather."""
    return spliced.groupBy("market", "item", "source_station").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("_matched").isNotNull()).alias("n_matched"),
    ).withColumn("n_missing", F.col("n_rows") - F.col("n_matched"))


def trim_station(df: DataFrame) -> DataFrame:
    return df.withColumn("station", trimmed("station"))


def null_cells(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Missing cells per column in one pass; floating NaN counts as missing."""
    columns = list(columns or df.columns)
    types = dict(df.dtypes)
    aggs = []
    for c in columns:
        missing = F.col(c).isNull()
        if types[c] in ("double", "float"):
            missing = missing | F.isnan(c)
        aggs.append(F.count_if(missing).alias(c))
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_cells")) for c in columns
    ]))
    return counts.select(stacked.alias("s")).select("s.*")


def clean_regional_weather(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Trim names, drop the id, collapse repeats and fill missing measures with 0.

    Returns the cleaned table and the per-column null counts taken before the
    fill. Raises :class:`ValidationError` if two different rows remain for
    one station and day.
    """
    rows = trim_station(raw).drop("station_id").dropDuplicates()
    nulls = null_cells(rows, list(REGIONAL_MEASURES))
    filled = rows.select(
        "station", "d", *[F.coalesce(F.col(m), F.lit(0.0)).alias(m) for m in REGIONAL_MEASURES]
    ).dropDuplicates()
    return filled, nulls


def require_one_row_per_station_day(clean: DataFrame) -> None:
    bad = conflicting_keys(clean, ["station", "d"]).limit(5).collect()
    if bad:
        sample = ", ".join(f"{r['station']} {r['d']}" for r in bad)
        raise ValidationError(f"conflicting weather rows for one station and day: {sample}")


def cumulative_weather(
    clean: DataFrame,
    measures: Sequence[str] = REGIONAL_MEASURES,
    windows: Sequence[int] = CUMULATIVE_WINDOWS,
) -> DataFrame:
    """The totals of :func:`cumulative_weather_wide` in long form.

    One row per station, day, measure and window; rows are stacked only after
    the windows, so the shuffle moves each station day once.
    """
    cells = F.array(*[
        F.struct(F.lit(m).alias("measure"), F.lit(n).alias("n"), F.col(f"{m}_{n}").alias("value"))
        for m in measures for n in windows
    ])
    wide = cumulative_weather_wide(clean, measures, windows)
    return wide.select("station", "d", F.explode(cells).alias("c")).select("station", "d", "c.measure", "c.n", "c.value")


def cumulative_weather_wide(
    clean: DataFrame,
    measures: Sequence[str] = REGIONAL_MEASURES,
    windows: Sequence[int] = CUMULATIVE_WINDOWS,
) -> DataFrame:
    """Trailing totals over the current and up to n-1 earlier rows, per station.

    Temperature is a plain sum with no base value. Column ``<measure>_<n>``
    holds the total over n rows.
    """
    w = ordered(["station"], "d")
    return clean.select("station", "d", *[
        F.sum(m).over(w.rowsBetween(-(n - 1), 0)).alias(f"{m}_{n}") for m in measures for n in windows
    ])


def join_season_totals(rows: DataFrame, clean: DataFrame, station_by_month: Mapping[int, str]) -> DataFrame:
    """Rows with a day ``d``, each with that day's trailing totals of the station in season.

    Totals are taken within a station before the match, so the first days of a
    season hold the new station's own past. Where the station has no row for
    the day the totals are null and the row stays. Other stations aren't read.
    """
    used = clean.filter(F.col("station").isin(*stations_of(station_by_month)))
    totals = cumulative_weather_wide(used).withColumnRenamed("station", "source_station")
    routed = rows.withColumn("source_station", station_for_month(F.month("d"), station_by_month))
    return routed.join(totals, ["source_station", "d"], "left")


def station_key(station: str = "station") -> F.Column:
    """Path-safe station name: every space and '/' becomes '_'."""
    return F.translate(F.col(station), " /", "__")


def station_row_counts(weather: DataFrame) -> DataFrame:
    """Rows and date span per trimmed station name; repeats counted as they occur."""
    return trim_station(weather).groupBy("station").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("d").alias("first_d"), F.max("d").alias("last_d")
    )


def station_weather_checks(raw: DataFrame) -> DataFrame:
    """Rows failing each input rule of the daily station feed, per station.

    Rows are first reduced to distinct rows with their number of copies, so
    each rule is one conditional sum weighted by copies.
    """
    cols = raw.columns
    distinct = raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
        "_d", cal.compact_date("obs_date")
    )
    per_day = Window.partitionBy("station", "_d")
    distinct = distinct.withColumn(
        "_on_day", F.when(F.col("_d").isNotNull(), F.count(F.lit(1)).over(per_day))
    )
    copies = F.col("_copies")

    def weighted(cond):
        return F.sum(F.when(F.coalesce(cond, F.lit(False)), copies).otherwise(0)).cast("bigint")

    negative = (F.col("rain") < 0) | (F.col("sunshine") < 0) | (F.col("radiation") < 0)
    return distinct.groupBy("station").agg(
        F.sum(copies).cast("bigint").alias("n_rows"),
        weighted(F.col("_d").isNull()).alias("bad_date"),
        F.sum(copies - 1).cast("bigint").alias("repeated"),
        F.count_if(F.col("_on_day") > 1).alias("conflict"),
        weighted(F.col("temp_min") > F.col("temp_max")).alias("temp_order"),
        weighted((F.col("humidity") < 0) | (F.col("humidity") > 100)).alias("humidity_range"),
        weighted(negative).alias("negative"),
    )


def dekad_calendar(dates: DataFrame) -> DataFrame:
    """Calendar parts, dekad and season of each distinct date in column ``d``."""
    d = F.col("d")
    return dates.select("d").distinct().select(
        "d",
        F.year(d).alias("yr"), F.month(d).alias("mon"), F.dayofmonth(d).alias("dom"),
        cal.weekday_monday0(d).alias("weekday"),
        cal.dekad_index(d).alias("dekad_idx"),
        cal.dekad_label(d).alias("dekad_label"),
        cal.anchor_date(d).alias("anchor_d"),
        cal.dekad_ordinal(d).alias("dekad_ordinal"),
        cal.season_of_month(F.month(d)).alias("season"),
    )


def stamp_station_metadata(df: DataFrame, file_col: str = "source_file",
                           cols: Sequence[str] = ("region", "station")) -> DataFrame:
    """Stamp each file's region and station, taken from its earliest day, on all its rows.

    For weather exported as one file per station: the per-file values come
    from one small aggregate joined back on the file name. A file lacking
    either column is left unstamped.
    """
    if any(c not in df.columns for c in cols):
        return df
    first = df.groupBy(file_col).agg(*[F.min_by(c, F.struct("d", c)).alias(c) for c in cols])
    return df.drop(*cols).join(first, file_col, "left")


def dekad_weather_bank_wide(
    rollup: DataFrame,
    windows: Sequence[int] = BANK_WINDOWS,
    variables: Sequence[str] = STATION_VARS,
) -> DataFrame:
    """The window bank as one row per station and dekad, one column per variable and window.

    Column ``<variable>_<n>`` holds the trailing n-dekad value with the same
    rules as :func:`dekad_weather_bank`. All frames share one window
    specification, so Spark evaluates them in one window pass over each
    station's dekads; no pivot shuffle is needed.
    """
    w = ordered(["station"], "anchor_d")
    cols = []
    for v in variables:
        agg = F.avg if v in BANK_MEAN_VARS else F.sum
        for n in windows:
            cols.append(agg(F.col(v).cast("double")).over(w.rowsBetween(-(n - 1), 0)).alias(f"{v}_{n}"))
    return rollup.select("region", "station", "dekad_label", "anchor_d", *cols)


def estimate_from_other_stations(obs: DataFrame, measures: Sequence[str] = REPAIRED) -> DataFrame:
    """For every station and day of its span, each measure as observed and as the other stations suggest it.

    One struct per measure: ``observed`` (the mean of the day's distinct
    values, null in a gap), ``estimate`` and ``n_stations``, the others with a
    value that day. The estimate is the station's norm for the month of the
    year plus what the others are above theirs on average, so a warm place
    stays warm. An observed value has no part in its own estimate. Without a
    norm there is none.
    """
    sets = obs.select(trimmed("station").alias("station"), "d", *measures).groupBy("station", "d").agg(
        *(F.collect_set(m).alias(m) for m in measures))
    mean = lambda held: F.try_divide(F.aggregate(held, F.lit(0.0), lambda a, b: a + b), F.size(held))
    days = sets.select("station", "d", *(mean(F.col(m)).alias(m) for m in measures))
    span = sets.groupBy("station").agg(F.sequence(F.min("d"), F.max("d")).alias("d")).select("station", F.explode("d").alias("d"))
    of_month, of_day = Window.partitionBy("station", F.month("d")), Window.partitionBy("d")
    summed = span.join(days, ["station", "d"], "left").select("*", *(
        column for m in measures for column in (F.sum(m).over(of_month).alias(f"{m}_sum"), F.count(m).over(of_month).alias(f"{m}_n"))))
    above = summed.withColumns({f"{m}_above": F.col(m) - F.col(f"{m}_sum") / F.col(f"{m}_n") for m in measures})

    def estimated(m: str) -> Column:
        own = F.when(F.col(m).isNotNull(), 1).otherwise(0)
        norm = F.try_divide(F.col(f"{m}_sum") - F.coalesce(m, F.lit(0.0)), F.col(f"{m}_n") - own)
        others = F.count(m).over(of_day) - own
        higher = F.try_divide(F.sum(f"{m}_above").over(of_day) - F.coalesce(f"{m}_above", F.lit(0.0)), others)
        value = norm + F.coalesce(higher, F.lit(0.0))
        if m not in BELOW_ZERO:
            value = F.when(value < 0, 0.0).otherwise(value)
        return F.struct(F.col(m).alias("observed"), value.alias("estimate"), others.alias("n_stations")).alias(m)

    return above.select("station", "d", *(estimated(m) for m in measures))
