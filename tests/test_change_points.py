"""Price periods against a trial of every division."""

from __future__ import annotations

import datetime as dt
import math
from itertools import combinations

import numpy as np
import pytest

from estatelake.plans.change_points import PENALTY, TIE, best_starts, price_change_points

SALE = "neighborhood string, borough_name string, sale_date date, sale_price int"


def _try_all(months: list[list[float]], penalty: float) -> list[int]:
    prices = np.concatenate(months)
    period = penalty * math.log(len(prices)) * prices.var()
    divisions = []
    for cuts in range(len(months)):
        for inner in combinations(range(1, len(months)), cuts):
            edges = [0, *inner, len(months)]
            parts = [np.concatenate(months[a:b]) for a, b in zip(edges, edges[1:])]
            divisions.append((sum(((p - p.mean()) ** 2).sum() + period for p in parts), edges[:-1]))
    least = min(cost for cost, _ in divisions)
    return min((len(starts), starts) for cost, starts in divisions if cost <= least + TIE)[1]


@pytest.mark.parametrize("seed", range(40))
def test_division_is_the_cheapest_of_all(seed):
    rng = np.random.default_rng(seed)
    levels = np.repeat(rng.choice([12.0, 12.5, 14.0], 4), rng.integers(1, 4, 4))
    months = [level + rng.choice([0.0, 0.05, 0.5]) * rng.normal(size=rng.integers(1, 6)) for level in levels]
    penalty = float(rng.choice([0.0, 0.2, PENALTY]))
    n, mean, variance = (np.array([f(m) for m in months], float) for f in (len, np.mean, np.var))
    assert best_starts(n, mean, variance, penalty) == _try_all(months, penalty)


def test_a_lasting_rise_is_dated_and_scatter_is_not(spark):
    day = lambda i: dt.date(2020 + i // 12, i % 12 + 1, 1 + i % 28)
    rows = [(" Riverside", "Bronx", day(i), p * (2 if i >= 20 else 1)) for i in range(36) for p in (100_000, 120_000)]
    rows += [("RIVERSIDE", "Queens", day(i), 100_000 + 9_000 * (i % 2)) for i in range(30)]
    rows += [("ONCE", "Queens", day(3), 50_000), ("FLAT", "Queens", day(1), 70_000), ("FLAT", "Queens", day(9), 70_000)]
    rows += [(None, "Queens", day(1), 60_000), ("ONCE", "Queens", None, 60_000)]
    out = price_change_points(spark.createDataFrame(rows, SALE)).orderBy("borough_name", "area_name", "period").collect()
    assert [tuple(r)[:6] for r in out] == [
        ("RIVERSIDE", "Bronx", 1, dt.date(2020, 1, 1), dt.date(2021, 8, 1), 40),
        ("RIVERSIDE", "Bronx", 2, dt.date(2021, 9, 1), dt.date(2022, 12, 1), 32),
        ("FLAT", "Queens", 1, dt.date(2020, 2, 1), dt.date(2020, 10, 1), 2),
        ("ONCE", "Queens", 1, dt.date(2020, 4, 1), dt.date(2020, 4, 1), 1),
        ("RIVERSIDE", "Queens", 1, dt.date(2020, 1, 1), dt.date(2022, 6, 1), 30)]
    assert out[1].change_pct == pytest.approx(100) and out[0].change_pct is None
    assert out[0].typical_price == pytest.approx(math.sqrt(100_000 * 120_000))
    assert price_change_points(spark.createDataFrame([], SALE)).count() == 0
