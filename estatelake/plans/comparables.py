"""What a property is worth beside others like it.

Sales are valued by earlier sales of their area and class, listings are compared
with the nearest ones of their room type, and the price index of a borough is
freed from changes in what was sold.
"""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.areas import area_name
from estatelake.operators.lineage import cut_lineage

EARTH_RADIUS = 6_371_000  # metres
# Space is cut into cubes with sides of 32 metres times a power of two; at the top level one cube holds the earth.
SMALLEST_CUBE, TOP_LEVEL = 32, 19
AXES = ("x", "y", "z")
_SMALL = [f"{axis}_small" for axis in AXES]
_CUBE = ["room_type", "level", *[f"{axis}_cube" for axis in AXES]]


def comparable_sale_values(sales: DataFrame, days: int = 365) -> DataFrame:
    """Each sale with the value that comparable sales give it: those of the same borough,
    area and category in the ``days`` before, by their price per square foot.

    Sales are added up by day first, so the window that slides over a hot area sees
    at most one row a day, and no pairs of sales arise.  Sales without a date or an
    area are left out; no category is a category of its own.
    """
    key = ["borough_name", "area_name", "category"]
    sales = sales.where("sale_date is not null and neighborhood is not null").select(
        "address", area_name(F.col("neighborhood")).alias("area_name"), "borough_name",
        area_name(F.col("building_class_category")).alias("category"), "sale_date", "sale_price", "gross_square_feet")
    before = Window.partitionBy(*key).orderBy(F.unix_date("sale_date")).rangeBetween(-days, -1)
    daily = (sales.groupBy(*key, "sale_date")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("sale_price").alias("price"), F.sum("gross_square_feet").alias("feet"))
             .select(*[F.col(c).alias(f"of_{c}") for c in (*key, "sale_date")],
                     F.coalesce(F.sum("n").over(before), F.lit(0)).alias("comparable_count"),
                     (F.sum("price").over(before) / F.sum("feet").over(before)).alias("price_per_foot")))
    same = reduce(lambda a, b: a & b, [F.col(f"of_{c}").eqNullSafe(F.col(c)) for c in (*key, "sale_date")])
    value = F.col("gross_square_feet") * F.col("price_per_foot")
    return sales.join(daily, same).select(
        "address", "area_name", "borough_name", "category", "sale_date", "sale_price", "comparable_count",
        value.alias("estimated_value"), ((F.col("sale_price") - value) / value * 100).alias("value_gap_pct"))


def _located(listings: DataFrame) -> DataFrame:
    """The latest row of each listing with a position: metres along three axes from a
    corner of the cube around the earth, and the smallest cube there."""
    order = F.struct(F.col("last_scraped").isNull(), -F.unix_micros(F.col("last_scraped").cast("timestamp")), "price", "latitude", "longitude", "room_type")
    latest = (listings.where("latitude between -90 and 90 and longitude between -180 and 180")
              .groupBy("id").agg(F.min(order).alias("row"))
              .select("id", "row.room_type", "row.price", *[F.radians(F.col(f"row.{c}").cast("double")).alias(c) for c in ("latitude", "longitude")]))
    ring = F.cos("latitude")
    axes = zip(AXES, (ring * F.cos("longitude"), ring * F.sin("longitude"), F.sin("latitude")))
    points = latest.withColumns({axis: (1 + value) * EARTH_RADIUS for axis, value in axes})
    return points.withColumns({small: F.floor(F.col(axis) / SMALLEST_CUBE).cast("int") for axis, small in zip(AXES, _SMALL)})


def _nearest(queries: DataFrame, candidates: DataFrame, cubes: DataFrame, k: int, within_reach: bool) -> DataFrame:
    """The ``k`` nearest others of each query, among the candidates in the cubes of its level
    that its ``reach`` (metres) touches."""
    for axis in AXES:
        edge = lambda sign: f"shiftright(int(greatest(0, {axis} {sign} reach) / {SMALLEST_CUBE}), level)"
        queries = queries.withColumn(f"{axis}_cube", F.explode(F.expr(f"sequence({edge('-')}, {edge('+')})")))
    # Candidates go to the levels at which a query asks for their cube, mostly one or two.
    asked = cubes.join(queries.select(*_CUBE).distinct().hint("merge"), _CUBE).select(*_CUBE, *_SMALL)
    others = candidates.join(asked.hint("merge"), ["room_type", *_SMALL]).select(
        *_CUBE, F.col("id").alias("other"), F.col("price").alias("other_price"), *[F.col(a).alias(f"other_{a}") for a in AXES])
    chord = F.sqrt(reduce(lambda a, b: a + b, [F.pow(F.col(a) - F.col(f"other_{a}"), F.lit(2)) for a in AXES]))
    metres = F.round(2 * EARTH_RADIUS * F.asin(F.least(F.lit(1.0), chord / (2 * EARTH_RADIUS)))).cast("long")
    pairs = queries.join(others.hint("merge"), _CUBE).where(F.col("id") != F.col("other"))
    if within_reach:
        pairs = pairs.where(chord <= F.col("reach"))
    first = Window.partitionBy("id").orderBy("metres", "other")
    return (pairs.select("id", "other", "other_price", metres.alias("metres"))
            .withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k))


def nearest_comparable_rents(listings: DataFrame, k: int = 10) -> DataFrame:
    """Each listing's price against the mean of the ``k`` nearest others of its room type,
    wherever areas end; of equally far ones (in whole metres) the smaller ids count.

    Every listing searches at its own scale: the smallest cube around it that holds
    more than ``k`` listings.  Those bound how far the nearest can be, so a second
    search in the cubes within that distance is complete, in towns and far from them.
    Listings without a valid position are left out.

    Each search reads the narrow tables that the step before it stored.  As one plan, every
    step would hold its inputs' plans several times over, and the plan alone would fill Spark's driver.
    Joins merge where the rows lie: Spark takes these tables for smaller than they are and would broadcast them.
    """
    points = cut_lineage(_located(listings))
    # Of listings at one spot only the first can be among anyone's nearest.
    spot = Window.partitionBy("room_type", "latitude", "longitude").orderBy("id")
    candidates = cut_lineage(points.withColumn("n", F.row_number().over(spot)).where(F.col("n") <= k + 1).drop("n", "latitude", "longitude"))
    cubes = (cut_lineage(candidates.groupBy("room_type", *_SMALL).agg(F.count(F.lit(1)).alias("n")))
             .withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(TOP_LEVEL))))
             .withColumns({f"{axis}_cube": F.expr(f"shiftright({axis}_small, level)") for axis in AXES}))
    filled = cubes.groupBy(*_CUBE).agg(F.sum("n").alias("held")).where(F.col("held") > k).drop("held")
    levels = cubes.join(filled.hint("merge"), _CUBE).groupBy("room_type", *_SMALL).agg(F.min("level").alias("level"))
    queries = cut_lineage(points.select("id", "room_type", *AXES, *_SMALL).join(levels.hint("merge"), ["room_type", *_SMALL], "left")
                          .withColumn("level", F.coalesce("level", F.lit(TOP_LEVEL))).drop(*_SMALL))
    some = _nearest(queries.withColumn("reach", F.lit(0.0)), candidates, cubes, k, within_reach=False)
    bound = some.where(F.col("rank") == k).select("id", (F.col("metres") + 1.0).alias("reach"))
    queries = cut_lineage(queries.join(bound.hint("merge"), "id", "left").withColumn("reach", F.coalesce("reach", F.lit(2.0 * EARTH_RADIUS))))
    found = (_nearest(queries, candidates, cubes, k, within_reach=True).groupBy("id")
             .agg(F.count(F.lit(1)).cast("int").alias("n"), F.max("metres").alias("farthest_metres"), F.avg("other_price").alias("avg_neighbour_price")))
    gap = (F.col("price") - F.col("avg_neighbour_price")) / F.col("avg_neighbour_price") * 100
    return (points.select("id", "room_type", "price").join(found.hint("merge"), "id", "left")
            .select("id", "room_type", "price", F.coalesce("n", F.lit(0)).alias("neighbour_count"),
                    "farthest_metres", "avg_neighbour_price", gap.alias("price_gap_pct")))


# Executors need no copy of this package: the function travels with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _year_effects(cells: pd.DataFrame) -> pd.DataFrame:
    """Solve one borough's model from the sums of its sales by year, area and category."""
    codes = [pd.factorize(cells[c], sort=c == "sale_year", use_na_sentinel=False) for c in ("sale_year", "area", "category")]
    sizes = [len(values) for _, values in codes]
    at = np.stack([code + offset for (code, _), offset in zip(codes, np.cumsum([0, *sizes[:-1]]))])
    width = sum(sizes) + 1
    squares, right = np.zeros((width, width)), np.zeros(width)
    for one in at:
        for other in at:
            np.add.at(squares, (one, other), cells["n"])
        np.add.at(squares[-1], one, cells["x"])
        np.add.at(right, one, cells["y"])
    squares[:, -1] = squares[-1]
    squares[-1, -1], right[-1] = cells["xx"].sum(), cells["xy"].sum()
    penalised = np.arange(sizes[0], width)
    squares[penalised, penalised] += 1
    effects = np.linalg.solve(squares, right)[:sizes[0]]
    counts = cells.groupby("sale_year")["n"].sum()
    return pd.DataFrame({"borough_name": cells["borough_name"].iloc[0], "sale_year": codes[0][1], "sales_count": counts.to_numpy(),
                         "price_index": 100 * np.exp(effects - effects[0])})


def mix_adjusted_price_index(sales: DataFrame) -> DataFrame:
    """Per borough and year, the price level with the first year as 100, as if the same mix
    of areas, categories and sizes had been sold every year.

    ln(price) is a year effect plus an area effect, a category effect and a share of
    ln(floor area), fitted by least squares with a penalty of 1 on the square of all but the
    year effects.  Sales are added up by year, area and category in Spark; the task
    that solves a borough's model holds its areas and categories, however many sales
    there are.  Sales without a date are left out.
    """
    x, y = F.ln("gross_square_feet"), F.ln("sale_price")
    sums = (sales.where("sale_date is not null")
            .groupBy("borough_name", F.year("sale_date").alias("sale_year"), area_name(F.col("neighborhood")).alias("area"),
                     area_name(F.col("building_class_category")).alias("category"))
            .agg(F.count(F.lit(1)).alias("n"), F.sum(x).alias("x"), F.sum(y).alias("y"), F.sum(x * x).alias("xx"), F.sum(x * y).alias("xy")))
    return sums.groupBy("borough_name").applyInPandas(
        _year_effects, "borough_name string, sale_year int, sales_count bigint, price_index double")
