"""Run a job on Spark and its reference SQL on DuckDB, and compare the rows."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = (
    "price_daily", "arrival_daily", "dekad_quotes", "station_daily", "weather_obs",
    "station_registry", "origin_trades", "crop_output",
)


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple(
        (0, "") if x is None else (1, round(x, 6)) if isinstance(x, float) else (1, str(x))
        for x in row
    )


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple):
        return isinstance(b, tuple) and len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if a == "nan" or b == "nan":
            return a == b
        return abs(a - b) <= 1e-6 * max(1.0, abs(a), abs(b))
    return a == b


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def spark_rows(df):
    return df.columns, sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def assert_same(left, right) -> None:
    """Two DataFrames hold the same rows (doubles to 1e-6 relative)."""
    lcols, lrows = spark_rows(left)
    rcols, rrows = spark_rows(right)
    assert lcols == rcols
    assert len(lrows) == len(rrows), (len(lrows), len(rrows))
    bad = [(a, b) for a, b in zip(lrows, rrows) if not _close(a, b)]
    assert not bad, bad[:3]
