"""Approximate quantiles against the exact ranks of a brute-force sort."""

import bisect
import math
from collections import defaultdict

from pyspark.sql import functions as F

from cropcast.functions.areas import classify_origin
from cropcast.operators import regional as rg
from cropcast.plans import trades
from cropcast.sources.tables import read_table


def test_quantiles_are_group_values_within_rank_tolerance(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = trades.trade_volume_quantiles(spark, root).collect()
    latest = rg.latest_trades(read_table(spark, root, "origin_trades")).filter(F.col("volume").isNotNull())
    groups = defaultdict(list)
    for r in latest.select(classify_origin("city").alias("area"), "item", "volume").collect():
        groups[(r["area"], r["item"])].append(r["volume"])
    assert {(r["area"], r["item"]) for r in got} == set(groups)
    for r in got:
        values = sorted(groups[(r["area"], r["item"])])
        n = len(values)
        assert r["n"] == n
        for q, name in ((0.5, "q50"), (0.9, "q90"), (0.99, "q99")):
            v = r[name]
            assert v in values
            lo, hi = bisect.bisect_left(values, v) + 1, bisect.bisect_right(values, v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (r, name)
