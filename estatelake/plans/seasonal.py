"""Listing-sale pairs, weather trends and seasonal activity.

Pairing every listing with every sale of its area gives a relation whose
size is the sum over areas of listings x sales: quadratic in a hot area.
The seasonal and property-type marts never build it.  They reduce listings to a
count and a price sum per area, reduce sales to counts per area and day (or
building class), join those aggregates, and multiply: a sale joined with an
area of n listings whose prices sum to P stands for n pairs whose prices sum
to P.  The results equal aggregating the full pair relation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.areas import area_name
from estatelake.functions.calendar import season, season_of_month

# Price sums multiplied by pair counts are kept exact and overflow-free.
_EXACT = "decimal(38,0)"

def rental_pair_counts(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Size of the listing-sale pair relation per area, without building it:
    listings, sales and their product for every area present on both sides
    (equal non-NULL normalised names, ``neighbourhood_group`` equal to
    ``borough_name``)."""
    per_sales = (sales.filter(F.col("neighborhood").isNotNull())
                 .groupBy(area_name(F.col("neighborhood")).alias("_area"), "borough_name")
                 .agg(F.count(F.lit(1)).alias("sales_count")))
    return (listing_area_totals(listings).join(per_sales, ["_area", "borough_name"])
            .select(F.col("_area").alias("area_name"), "borough_name",
                    F.col("listing_n").alias("listing_count"), "sales_count",
                    (F.col("listing_n") * F.col("sales_count")).alias("pair_count")))


def listing_area_totals(listings: DataFrame) -> DataFrame:
    """Per listing area (``_area``, ``borough_name``): listing count and price sum."""
    return (listings.filter(F.col("neighbourhood").isNotNull())
            .groupBy(area_name(F.col("neighbourhood")).alias("_area"),
                     F.col("neighbourhood_group").alias("borough_name"))
            .agg(F.count(F.lit(1)).alias("listing_n"),
                 F.sum(F.col("price").cast(_EXACT)).alias("listing_price_sum")))


def weather_trends(weather: DataFrame) -> DataFrame:
    """Mean daily maximum, minimum and mean temperature per season and month,
    years pooled; a repeated date counts each time."""
    return (weather.groupBy("season", F.month("date").alias("month"))
            .agg(F.avg("maximum_temperature").alias("avg_max_temperature"),
                 F.avg("minimum_temperature").alias("avg_min_temperature"),
                 F.avg("mean_temperature").alias("avg_mean_temperature"),
                 F.count(F.lit(1)).alias("day_count")))


def seasonal_trends(listings: DataFrame, sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Listing price, temperature and listing-sale pair counts per season of
    the weather row and month of sale, joining area pairs to daily weather.

    Equal to grouping the listing-sale pairs joined with weather on the sale date: a sale
    in an area with n listings contributes n pairs per weather row of its day.
    """
    per_area = listing_area_totals(listings)
    sales_by_day = (sales.filter(F.col("sale_date").isNotNull() & F.col("neighborhood").isNotNull())
                    .groupBy(area_name(F.col("neighborhood")).alias("_area"), "borough_name", "sale_date")
                    .agg(F.count(F.lit(1)).alias("sale_n")))
    pairs_by_day = (sales_by_day.join(per_area, ["_area", "borough_name"])
                    .groupBy("sale_date")
                    .agg(F.sum(F.col("sale_n") * F.col("listing_n")).alias("pairs"),
                         F.sum(F.col("sale_n").cast(_EXACT) * F.col("listing_price_sum")).alias("price_sum")))
    joined = pairs_by_day.join(weather.select(F.col("date").alias("sale_date"), "season", "mean_temperature"),
                               "sale_date")
    return (joined.groupBy("season", F.month("sale_date").alias("month"))
            .agg((F.sum("price_sum").cast("double") / F.sum("pairs")).alias("avg_rental_price"),
                 (F.sum(F.col("mean_temperature") * F.col("pairs"))
                  / F.sum(F.when(F.col("mean_temperature").isNotNull(), F.col("pairs")))).alias("avg_temperature"),
                 F.sum("pairs").alias("rental_count")))


def property_types(listings: DataFrame, sales: DataFrame, high_demand: DataFrame) -> DataFrame:
    """Listing-sale pair counts per building class in the high-demand areas.

    A pair is kept when its listing's normalised name is the normalised name
    of any high-demand row, whatever the borough.  The high-demand table has
    at most n rows, so it is broadcast.
    """
    names = F.broadcast(high_demand.select(area_name(F.col("neighbourhood")).alias("_area"))
                        .filter(F.col("_area").isNotNull()).distinct())
    per_area = listing_area_totals(listings).join(names, "_area", "left_semi")
    sales_by_class = (sales.filter(F.col("neighborhood").isNotNull())
                      .withColumn("_area", area_name(F.col("neighborhood")))
                      .join(names, "_area", "left_semi")
                      .groupBy("_area", "borough_name", "building_class_category")
                      .agg(F.count(F.lit(1)).alias("sale_n")))
    return (sales_by_class.join(per_area, ["_area", "borough_name"])
            .groupBy(F.col("_area").alias("neighbourhood"), "building_class_category")
            .agg(F.sum(F.col("sale_n") * F.col("listing_n")).alias("count")))


def daily_sales_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Per sale date: sale count and mean price beside the day's mean temperature."""
    daily = (sales.filter(F.col("sale_date").isNotNull()).groupBy("sale_date")
             .agg(F.count(F.lit(1)).alias("sales_count"), F.avg("sale_price").alias("avg_sale_price")))
    temps = (weather.groupBy(F.col("date").alias("sale_date"))
             .agg(F.avg("mean_temperature").alias("avg_mean_temperature")))
    return (daily.join(temps, "sale_date", "left")
            .select("sale_date", season(F.col("sale_date")).alias("season"), "sales_count",
                    "avg_sale_price", "avg_mean_temperature"))


def monthly_sales_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Per calendar month (years pooled): sales activity and mean temperature."""
    s = (sales.filter(F.col("sale_date").isNotNull()).groupBy(F.month("sale_date").alias("month"))
         .agg(F.count(F.lit(1)).alias("sales_count"), F.avg("sale_price").alias("avg_sale_price")))
    w = (weather.groupBy(F.month("date").alias("month"))
         .agg(F.avg("mean_temperature").alias("avg_mean_temperature")))
    j = s.join(w, "month", "full_outer")
    return j.select("month", season_of_month(F.col("month")).alias("season"),
                    F.coalesce(F.col("sales_count"), F.lit(0).cast("bigint")).alias("sales_count"),
                    "avg_sale_price", "avg_mean_temperature")


def weather_gaps(weather: DataFrame) -> DataFrame:
    """Calendar days between the first and last weather day with no weather row.

    The span is one row of min/max dates expanded into its days: bounded by
    the calendar, not by the data volume.
    """
    span = weather.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    days = span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence(F.col("lo"), F.col("hi"), F.expr("INTERVAL 1 DAY"))).alias("date"))
    present = weather.select("date").distinct()
    return days.join(present, "date", "left_anti")


def sales_last_known_weather(sales: DataFrame, weather: DataFrame) -> DataFrame:
    """Every dated sale with the latest valid weather up to its day and that weather's age in days.

    The look-back runs over distinct days, not sales: at most one row per calendar day
    reaches its window, and the sales then join on their day.
    """
    known = weather.groupBy("date").agg(F.avg("mean_temperature").alias("mean_temperature"))
    dated = sales.where("sale_date is not null")
    days = dated.select("sale_date").distinct().join(known, F.col("sale_date") == F.col("date"), "full")
    day = F.coalesce("sale_date", "date")
    so_far = Window.orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    seen = F.when(F.col("date").isNotNull(), F.struct("date", "mean_temperature"))
    latest = days.select(day.alias("sale_date"), F.last(seen, ignorenulls=True).over(so_far).alias("_seen"))
    return (dated.join(latest, "sale_date", "left")
            .select("address", "borough_name", "sale_date", "sale_price", F.col("_seen.date").alias("weather_date"),
                    F.datediff("sale_date", F.col("_seen.date")).alias("days_old"),
                    F.col("_seen.mean_temperature").alias("mean_temperature")))
