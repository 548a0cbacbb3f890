"""Producing areas, their weather stations, and routing by month.

Three areas supply most of the market: 해남 (Haenam) in winter, the highland
counties around 대관령 (Daegwallyeong) in summer and 춘천 (Chuncheon) in spring.
Trades from any other origin county are 기타 (other).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HAENAM, DAEGWALLYEONG, CHUNCHEON, OTHER = "해남", "대관령", "춘천", "기타"
MAIN_AREAS = (HAENAM, DAEGWALLYEONG, CHUNCHEON)

# Origin rules in the order they are tried: the first area whose county
# fragments occur in the origin text wins; anything else is 기타.
ORIGIN_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    (HAENAM, ("해남",)),
    (CHUNCHEON, ("춘천",)),
    (DAEGWALLYEONG, ("평창", "강릉", "정선", "태백")),
)

# Station in season by month: 해남 for December to May, 대관령 for June to November.
TWO_STATION_MONTHS: dict[int, str] = {
    12: HAENAM, 1: HAENAM, 2: HAENAM, 3: HAENAM, 4: HAENAM, 5: HAENAM,
    6: DAEGWALLYEONG, 7: DAEGWALLYEONG, 8: DAEGWALLYEONG,
    9: DAEGWALLYEONG, 10: DAEGWALLYEONG, 11: DAEGWALLYEONG,
}

# Station in season by month: 춘천 for March to May, 대관령 for June to August,
# 해남 otherwise.
THREE_STATION_MONTHS: dict[int, str] = {
    1: HAENAM, 2: HAENAM, 3: CHUNCHEON, 4: CHUNCHEON, 5: CHUNCHEON,
    6: DAEGWALLYEONG, 7: DAEGWALLYEONG, 8: DAEGWALLYEONG,
    9: HAENAM, 10: HAENAM, 11: HAENAM, 12: HAENAM,
}


def classify_origin(
    city: Column | str,
    rules: Sequence[tuple[str, Sequence[str]]] = ORIGIN_RULES,
    other: str = OTHER,
) -> Column:
    """Area of an origin county by substring rules on the raw text; null is ``other``."""
    c = F.col(city) if isinstance(city, str) else city
    expr = None
    for area, fragments in rules:
        cond = None
        for fragment in fragments:
            hit = c.contains(fragment)
            cond = hit if cond is None else (cond | hit)
        cond = F.coalesce(cond, F.lit(False))
        expr = F.when(cond, F.lit(area)) if expr is None else expr.when(cond, F.lit(area))
    return expr.otherwise(F.lit(other))


def station_for_month(month: Column | str, station_by_month: Mapping[int, str]) -> Column:
    """Station in season for a month number, from a month-to-station map."""
    m = F.col(month) if isinstance(month, str) else month
    expr = None
    for mon in sorted(station_by_month):
        cond = m == F.lit(mon)
        station = F.lit(station_by_month[mon])
        expr = F.when(cond, station) if expr is None else expr.when(cond, station)
    return expr


def stations_of(station_by_month: Mapping[int, str]) -> list[str]:
    return sorted(set(station_by_month.values()))
