"""Declared schemas of the raw feeds and readers for them.

Each feed is a Parquet table named ``<name>.parquet`` under one folder. The
schema is declared rather than inferred so that a missing or retyped column
fails at read time, and so that column pruning and filter pushdown reach the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_D = T.DoubleType()
_L = T.LongType()
_I = T.IntegerType()
_DATE = T.DateType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    # daily wholesale price quotes; one series is (market, item, grade)
    "price_daily": _schema(
        ("price_id", _L), ("d", _DATE), ("market", _S), ("item", _S), ("unit", _S),
        ("grade", _S), ("price", _D), ("price_prev_day", _D), ("price_prev_year", _D),
        ("loaded_at", _TS),
    ),
    # daily arrival volume (tonnes) per market and item
    "arrival_daily": _schema(
        ("arrival_id", _L), ("d", _DATE), ("market", _S), ("item", _S), ("volume", _D),
        ("volume_prev_day", _D), ("volume_prev_year", _D), ("loaded_at", _TS),
    ),
    # ten-day price quotes labelled like 202501상순
    "dekad_quotes": _schema(
        ("dekad_label", _S), ("market", _S), ("item", _S), ("price", _D),
        ("prev_year", _D), ("normal_price", _D),
    ),
    # daily station weather by station name, obs_date as yyyyMMdd text
    "station_daily": _schema(
        ("obs_date", _S), ("region", _S), ("station", _S), ("temp_avg", _D),
        ("temp_max", _D), ("temp_min", _D), ("humidity", _D), ("rain", _D),
        ("sunshine", _D), ("radiation", _D),
    ),
    # daily weather by station id
    "weather_obs": _schema(
        ("station_id", _L), ("station", _S), ("d", _DATE), ("temp_avg", _D), ("rain", _D),
        ("sunshine", _D), ("radiation", _D),
    ),
    "station_registry": _schema(
        ("station_id", _L), ("station", _S), ("region", _S), ("province", _S),
        ("elevation_m", _D), ("opened_on", _DATE),
    ),
    # wholesale trades by producing origin (kg)
    "origin_trades": _schema(
        ("trade_id", _L), ("d", _DATE), ("market", _S), ("item", _S), ("province", _S),
        ("city", _S), ("grade", _S), ("volume", _D), ("ingested_at", _TS),
    ),
    # yearly production by province and crop, figures as printed text
    "crop_output": _schema(("province", _S), ("yr", _I), ("crop", _S), ("tons_text", _S)),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read feed ``name`` from folder ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
