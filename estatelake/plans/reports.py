"""Sales and listing reports: calendar and category breakdowns, approximate
quantiles and distinct counts, and outlier-trimmed area means.

All are aggregates that Spark combines map-side before shuffling, so a hot
borough or area sends one partial row per task, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions.areas import area_name
from estatelake.operators.trimming import trimmed_means

# Relative rank accuracy of the quantile sketches: 1 / accuracy of N.
QUANTILE_ACCURACY = 10000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def monthly_sales(sales: DataFrame) -> DataFrame:
    """Per borough and month (first day): count, total and mean sale price."""
    return (sales.filter(F.col("sale_date").isNotNull())
            .groupBy("borough_name", F.trunc("sale_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 F.sum(F.col("sale_price").cast("bigint")).alias("total_sale_price"),
                 F.avg("sale_price").alias("avg_sale_price")))


def yearly_borough_prices(sales: DataFrame) -> DataFrame:
    """Per borough and sale year: count and mean sale price."""
    return (sales.filter(F.col("sale_date").isNotNull())
            .groupBy("borough_name", F.year("sale_date").alias("sale_year"))
            .agg(F.count(F.lit(1)).alias("sales_count"), F.avg("sale_price").alias("avg_sale_price")))


def yearly_area_prices(sales: DataFrame) -> DataFrame:
    """Per area and sale year: count, mean price and the change in percent from
    the same area's previous calendar year (NULL when that year had no sale)."""
    yearly = (sales.filter(F.col("sale_date").isNotNull() & F.col("neighborhood").isNotNull())
              .groupBy(area_name(F.col("neighborhood")).alias("area_name"), "borough_name",
                       F.year("sale_date").alias("sale_year"))
              .agg(F.count(F.lit(1)).alias("sales_count"), F.avg("sale_price").alias("avg_sale_price")))
    prev = yearly.select("area_name", "borough_name", (F.col("sale_year") + 1).alias("sale_year"),
                         F.col("avg_sale_price").alias("_previous"))
    return (yearly.join(prev, ["area_name", "borough_name", "sale_year"], "left")
            .withColumn("change_pct", F.try_divide(F.col("avg_sale_price") - F.col("_previous"),
                                                   F.col("_previous")) * 100)
            .drop("_previous"))


def sales_totals_by_level(sales: DataFrame) -> DataFrame:
    """Count, total and mean of sales for the city, each borough and each area, with and without a
    division by building class and by year of sale.

    Missing names and dates form groups of their own, apart from the totals.  The sales are
    summed to the finest level first, so only those sums are repeated for the twelve levels.
    """
    finest = (sales.groupBy("borough_name", area_name(F.col("neighborhood")).alias("area_name"),
                            area_name(F.col("building_class_category")).alias("category"),
                            F.year("sale_date").alias("sale_year"))
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("sale_price").cast("bigint")).alias("price_sum")))
    places = ([], ["borough_name"], ["borough_name", "area_name"])
    levels = [[F.col(c) for c in (*place, *category, *year)]
              for place in places for category in ([], ["category"]) for year in ([], ["sale_year"])]
    split = lambda column: F.grouping(column) == 0
    return (finest.groupingSets(levels, "borough_name", "area_name", "category", "sale_year")
            .agg(F.when(split("area_name"), "area").when(split("borough_name"), "borough").otherwise("city").alias("place_level"),
                 split("category").alias("by_category"), split("sale_year").alias("by_year"),
                 F.sum("n").alias("sales_count"), F.sum("price_sum").alias("total_sale_price"))
            .select("place_level", "borough_name", "area_name", "by_category", "category", "by_year", "sale_year",
                    "sales_count", "total_sale_price",
                    (F.col("total_sale_price") / F.col("sales_count")).alias("avg_sale_price")))


def area_vs_borough_price_change(sales: DataFrame, threshold_pct_points: float = 20.0) -> DataFrame:
    """Per area and sale year with a previous year: the area's change in mean
    sale price beside its borough's change, their difference in percentage
    points, and whether it exceeds ``threshold_pct_points`` either way."""
    areas_yearly = yearly_area_prices(sales).filter(F.col("change_pct").isNotNull())
    boroughs_yearly = yearly_borough_prices(sales)
    prev = boroughs_yearly.select("borough_name", (F.col("sale_year") + 1).alias("sale_year"),
                                  F.col("avg_sale_price").alias("_previous"))
    borough_change = (boroughs_yearly.join(prev, ["borough_name", "sale_year"])
                      .select("borough_name", "sale_year",
                              (F.try_divide(F.col("avg_sale_price") - F.col("_previous"), F.col("_previous")) * 100)
                              .alias("borough_change_pct")))
    gap = F.col("change_pct") - F.col("borough_change_pct")
    return (areas_yearly.join(borough_change, ["borough_name", "sale_year"])
            .select("area_name", "borough_name", "sale_year", "sales_count",
                    F.col("change_pct").alias("area_change_pct"), "borough_change_pct",
                    gap.alias("difference_pct_points"),
                    (F.abs(gap) > threshold_pct_points).alias("diverges")))


def building_class_prices(sales: DataFrame) -> DataFrame:
    """Per borough and trimmed building class: count and mean sale price."""
    return (sales.groupBy("borough_name", F.trim(F.col("building_class_category")).alias("building_class_category"))
            .agg(F.count(F.lit(1)).alias("sales_count"), F.avg("sale_price").alias("avg_sale_price")))


def room_type_prices(listings: DataFrame) -> DataFrame:
    """Per borough and room type: listing count, mean price and availability."""
    return (listings.groupBy("neighbourhood_group", "room_type")
            .agg(F.count(F.lit(1)).alias("listing_count"), F.avg("price").alias("avg_price"),
                 F.avg("availability_365").alias("avg_availability")))


def approx_sale_price_quantiles(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per borough: exact sale count and approximate quartiles of sale price."""
    q = F.percentile_approx("sale_price", [0.25, 0.5, 0.75], accuracy)
    return (sales.groupBy("borough_name")
            .agg(F.count(F.lit(1)).alias("sales_count"), q.alias("_q"))
            .select("borough_name", "sales_count",
                    F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75")))


def approx_area_median_prices(sales: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per sales area: exact sale count and approximate median sale price."""
    return (sales.filter(F.col("neighborhood").isNotNull())
            .groupBy(area_name(F.col("neighborhood")).alias("area_name"), "borough_name")
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 F.percentile_approx("sale_price", 0.5, accuracy).alias("median_sale_price")))


def approx_area_median_rents(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per rental area: exact listing count and approximate median nightly price."""
    return (listings.filter(F.col("neighbourhood").isNotNull())
            .groupBy(area_name(F.col("neighbourhood")).alias("area_name"), "neighbourhood_group")
            .agg(F.count(F.lit(1)).alias("listing_count"),
                 F.percentile_approx("price", 0.5, accuracy).alias("median_price")))


def approx_distinct_addresses(sales: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per borough: exact sale count and the estimated number of distinct
    addresses, compared trimmed and upper-cased."""
    return (sales.groupBy("borough_name")
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 F.approx_count_distinct(area_name(F.col("address")), rsd).alias("distinct_addresses")))


def trimmed_area_sale_prices(sales: DataFrame, z: float = 3.0) -> DataFrame:
    """Per sales area: mean sale price after repeatedly removing prices more
    than z population standard deviations from the mean until none remain."""
    keyed = (sales.filter(F.col("neighborhood").isNotNull())
             .select(area_name(F.col("neighborhood")).alias("area_name"), "borough_name", "sale_price"))
    return trimmed_means(keyed, ["area_name", "borough_name"], "sale_price", z)
