"""Aggregate and arithmetic expressions that stay defined on degenerate input.

Spark's ANSI mode raises on division by zero; these expressions return null
instead, which the jobs treat as "undefined".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(text: Column | str) -> Column:
    """Text without white space of any kind around it."""
    return F.regexp_replace(_col(text), r"(?U)^\s+|\s+\z", "")


def pearson(y: Column | str, x: Column | str) -> Column:
    """Pearson r over rows where both values are present.

    Null with fewer than two pairs or when either side has zero variance.
    Built from the co-moment aggregates, which combine partial results, so it
    runs as a map-side partial aggregate.
    """
    yc, xc = _col(y), _col(x)
    return F.try_divide(F.regr_sxy(yc, xc), F.sqrt(F.regr_sxx(yc, xc) * F.regr_syy(yc, xc)))


def pair_count(y: Column | str, x: Column | str) -> Column:
    """Rows where both values are present."""
    return F.regr_count(_col(y), _col(x))


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den``, null when ``den`` is 0 or null."""
    return F.try_divide(_col(num), _col(den))


def finite_or_zero(x: Column | str) -> Column:
    """The value when it is a finite number, otherwise 0 (null, NaN, infinities)."""
    c = _col(x)
    bad = c.isNull() | F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
    return F.when(bad, F.lit(0.0)).otherwise(c)


def printed_number(text: Column | str) -> Column:
    """A number printed with optional thousands commas; any other text is 0.

    Surrounding white space is ignored; ``-``, empty text, ``nan``, values
    beyond the range of a double and forms that only programs write (``12d``,
    ``0x10``) give 0.
    """
    cleaned = F.regexp_replace(trimmed(text), ",", "")
    return finite_or_zero(F.when(cleaned.rlike(NUMBER), cleaned.try_cast("double")))
