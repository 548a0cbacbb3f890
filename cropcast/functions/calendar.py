"""Calendar expressions: dekads (ten-day periods), seasons and date parsing.

A month has three dekads: days 1-10, days 11-20 and day 21 to month end, so a
dekad lasts 8 to 11 days and a year has 36 of them. A dekad is labelled
``yyyyMM`` followed by its name and is anchored on the 5th, 15th or 25th.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Names of the early, middle and late dekad of a month.
DEKAD_NAMES = ("상순", "중순", "하순")

# Season names for spring (months 3-5), summer (6-8), autumn (9-11) and winter.
SPRING, SUMMER, AUTUMN, WINTER = "봄", "여름", "가을", "겨울"

_LABEL_PATTERN = r"^([0-9]{4})(0[1-9]|1[0-2])(상순|중순|하순)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dekad_index(d: Column | str) -> Column:
    """1 for days 1-10, 2 for days 11-20, 3 for day 21 to month end."""
    day = F.dayofmonth(_col(d))
    return F.when(day <= 10, F.lit(1)).when(day <= 20, F.lit(2)).otherwise(F.lit(3))


def dekad_name(index: Column | str) -> Column:
    i = _col(index)
    return (
        F.when(i == 1, F.lit(DEKAD_NAMES[0]))
        .when(i == 2, F.lit(DEKAD_NAMES[1]))
        .when(i == 3, F.lit(DEKAD_NAMES[2]))
    )


def dekad_label(d: Column | str) -> Column:
    """Label such as ``202501상순`` for the dekad holding date ``d``."""
    return F.concat(F.date_format(_col(d), "yyyyMM"), dekad_name(dekad_index(d)))


def anchor_date(d: Column | str) -> Column:
    """The 5th, 15th or 25th of the month: the anchor of the dekad holding ``d``."""
    c = _col(d)
    return F.make_date(F.year(c), F.month(c), dekad_index(c) * 10 - 5)


def dekad_ordinal(d: Column | str) -> Column:
    """Consecutive dekad number: ``year*36 + (month-1)*3 + index - 1``."""
    c = _col(d)
    return F.year(c) * 36 + (F.month(c) - 1) * 3 + dekad_index(c) - 1


def next_dekad(d: Column | str) -> Column:
    """The anchor date of the dekad after the one holding ``d``."""
    return anchor_date(F.date_add(anchor_date(d), 10))


def label_is_well_formed(label: Column | str) -> Column:
    """True for exactly ``yyyyMM`` (month 01-12) followed by a dekad name."""
    return F.coalesce(_col(label).rlike(_LABEL_PATTERN), F.lit(False))


def label_anchor_date(label: Column | str) -> Column:
    """Anchor date of a well-formed label; null for any other text."""
    c = _col(label)
    year = F.regexp_extract(c, _LABEL_PATTERN, 1)
    month = F.regexp_extract(c, _LABEL_PATTERN, 2)
    name = F.regexp_extract(c, _LABEL_PATTERN, 3)
    day = (
        F.when(name == DEKAD_NAMES[0], F.lit(5))
        .when(name == DEKAD_NAMES[1], F.lit(15))
        .when(name == DEKAD_NAMES[2], F.lit(25))
    )
    return F.when(
        label_is_well_formed(c),
        F.make_date(year.cast("int"), month.cast("int"), day),
    )


def compact_date(text: Column | str) -> Column:
    """Parse exactly eight digits as ``yyyyMMdd``; null for anything else."""
    c = _col(text)
    return F.when(c.rlike(r"^[0-9]{8}\z"), F.try_to_date(c, "yyyyMMdd"))


def season_of_month(month: Column | str) -> Column:
    m = _col(month)
    return (
        F.when(m.isin(3, 4, 5), F.lit(SPRING))
        .when(m.isin(6, 7, 8), F.lit(SUMMER))
        .when(m.isin(9, 10, 11), F.lit(AUTUMN))
        .otherwise(F.lit(WINTER))
    )


def weekday_monday0(d: Column | str) -> Column:
    """Day of week with Monday 0 and Sunday 6."""
    return F.weekday(_col(d))


def month_angle(month: Column | str) -> tuple[Column, Column]:
    """Sine and cosine of ``2*pi*month/12``: the month placed on a circle."""
    angle = F.lit(2.0) * F.pi() * _col(month).cast("double") / F.lit(12.0)
    return F.sin(angle), F.cos(angle)
