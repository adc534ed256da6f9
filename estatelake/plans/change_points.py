"""Months in which an area's price level shifted for good.

Spark reduces the sales to one row per area and month.  What remains of an area,
at most one row per calendar month, is divided into periods in one task.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.areas import area_name

# Cost of one more period, as a multiple of ln(sales) x variance.
PENALTY = 2.0
# Divisions whose costs differ by less count as equally good.
TIE = 1e-6

PERIODS = ("area_name string, borough_name string, period int, first_month date, last_month date, "
           "sales_count bigint, typical_price double, change_pct double")

# Executors need no copy of this package: the functions below travel with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def price_change_points(sales: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Periods of steady price level per area, with the change from one to the next in percent.

    Periods begin and end between calendar months.  The division is the one with the least sum of
    squared differences between log prices and their period's mean, plus ``penalty`` x
    ln(sales) x variance for each period.  Among equally good ones, fewer periods and then
    earlier cuts win.  Sales without a date or an area name are left out.
    """
    log_price = F.log(F.col("sale_price").cast("double"))
    months = (sales.where("sale_date is not null and neighborhood is not null")
              .groupBy(area_name(F.col("neighborhood")).alias("area_name"), "borough_name",
                       F.trunc("sale_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n"), F.avg(log_price).alias("mean"), F.var_pop(log_price).alias("variance")))

    def divide(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("month", ignore_index=True)
        starts = best_starts(rows["n"].to_numpy(float), rows["mean"].to_numpy(), rows["variance"].to_numpy(), penalty)
        ends = [*starts[1:], len(rows)]
        parts = [rows.iloc[a:b] for a, b in zip(starts, ends)]
        price = np.exp([np.average(p["mean"], weights=p["n"]) for p in parts])
        return pd.DataFrame({
            "area_name": rows["area_name"][0], "borough_name": rows["borough_name"][0],
            "period": range(1, len(parts) + 1),
            "first_month": [p["month"].iloc[0] for p in parts], "last_month": [p["month"].iloc[-1] for p in parts],
            "sales_count": [p["n"].sum() for p in parts], "typical_price": price,
            "change_pct": [None, *((price[1:] / price[:-1] - 1) * 100)]})

    return months.groupBy("area_name", "borough_name").applyInPandas(divide, PERIODS)


def best_starts(n: np.ndarray, mean: np.ndarray, variance: np.ndarray, penalty: float) -> list[int]:
    """First months of the periods that divide a series of monthly counts, means and variances best."""
    size = len(n)
    level = mean - np.average(mean, weights=n)  # sums of squares stay small, and exact, around the overall mean
    count, total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (n, n * level, n * (variance + level ** 2)))
    first, end = np.triu_indices(size + 1, 1)
    spread = np.full((size + 1, size + 1), np.inf)  # of the months from first up to end
    spread[first, end] = (squares[end] - squares[first]) - (total[end] - total[first]) ** 2 / (count[end] - count[first])
    spread += penalty * np.log(count[-1]) * squares[-1] / count[-1]

    # Least cost of the months from each one on, in any number of periods.
    free = np.full(size + 1, np.inf)
    free[size] = 0
    for i in range(size - 1, -1, -1):
        free[i] = np.min(spread[i] + free)
    limit = free[0] + TIE

    # The same in exactly one, two, ... periods, until that is as good.
    exact = [np.where(np.arange(size + 1) == size, 0.0, np.inf)]
    while exact[-1][0] > limit:
        exact.append(np.min(spread + exact[-1], axis=1))
    starts, spent = [0], 0.0
    for rest in exact[-2:0:-1]:
        costs = spent + spread[starts[-1]] + rest
        cut = int(np.argmax(costs <= max(limit, costs.min())))  # the least cost may exceed the limit by rounding
        spent += spread[starts[-1], cut]
        starts.append(cut)
    return starts
