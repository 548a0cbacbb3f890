"""Column selection, renaming and filling used when preparing exported tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_column(df: DataFrame, name: str, first_if_absent: bool = False) -> DataFrame:
    """Drop ``name``; when it is absent, drop nothing or, if asked, the first column."""
    if name in df.columns:
        return df.drop(name)
    return df.drop(df.columns[0]) if first_if_absent and df.columns else df


def fill_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Every null (and NaN) number becomes 0 and every null text '0'."""
    cols = list(columns or df.columns)
    return df.na.fill(0, subset=cols).na.fill("0", subset=cols)


def prefixed(df: DataFrame, renames: Mapping[str, str], prefix: str) -> DataFrame:
    """Rename measure columns with a prefix so two sources' measures do not collide."""
    return df.withColumnsRenamed({c: f"{prefix}{renames.get(c, c)}" for c in renames if c in df.columns})


def variable_columns(df: DataFrame, token: str) -> list[str]:
    """Columns whose name contains ``token``, in table order."""
    return [c for c in df.columns if token in c]


def unpivot_variables(df: DataFrame, ids: Sequence[str], token: str, value: str = "value") -> DataFrame:
    """Columns named ``<variable>_<rest>`` holding ``token`` into long rows.

    The variable is the text before the first underscore; ``column`` keeps the
    full name.
    """
    cols = variable_columns(df, token)
    long = df.select(*ids, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("double").alias(value)) for c in cols
    ])).alias("_u")).select(*ids, "_u.column", f"_u.{value}")
    return long.withColumn("variable", F.regexp_extract("column", r"^([^_]*)", 1))
