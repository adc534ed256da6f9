"""Gold tables brought up to date from newly loaded sales alone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.functions.areas import area_name
from estatelake.jobs.refresh import RefreshSettings
from estatelake.jobs.sales_table import LOAD, NAME, YEAR, in_years
from estatelake.plans import areas, boroughs
from estatelake.sources.tables import GOLD, SILVER, Lakehouse, publish, read_table, stored_here

# Sums per area and year of the sales counted so far, from which all means follow.
SUMS = "sales_sums"


def update_gold_with_new_sales(spark: SparkSession, lake: Lakehouse, settings: RefreshSettings = RefreshSettings(),
                               restated_years: tuple[int, ...] = ()) -> DataFrame:
    """Update the four gold tables that rest on area and borough sale prices; returns the opportunities.

    Silver sales must be the table of :mod:`estatelake.jobs.sales_table`.  Only loads after the last
    one counted are read.  The sums and the last load they count are stored in one step, so a run repeated
    after a stop counts no sale twice.  Name the years restated since the last update in
    ``restated_years``: they are counted anew.
    """
    sales, again = read_table(spark, SILVER, NAME), in_years(list(restated_years))
    counted = read_table(spark, GOLD, SUMS) if stored_here(spark, lake, GOLD, SUMS) else None
    last = counted.agg(F.max(LOAD)).first()[0] if counted is not None else None
    if last is not None:
        sales = sales.where((F.col(LOAD) > last) | again if restated_years else F.col(LOAD) > last)
    sums = (sales.groupBy(area_name(F.col("neighborhood")).alias(areas.AREA), "borough_name", YEAR)
            .agg(F.min("neighborhood").alias("neighborhood"), F.sum(F.col("sale_price").cast("bigint")).alias("price_sum"),
                 F.count(F.lit(1)).alias("sales_count"), F.max(LOAD).alias(LOAD)))
    if last is not None:
        sums = (counted.where(~again).unionByName(sums).groupBy(areas.AREA, "borough_name", YEAR)
                .agg(F.min("neighborhood").alias("neighborhood"), F.sum("price_sum").alias("price_sum"),
                     F.sum("sales_count").alias("sales_count"), F.max(LOAD).alias(LOAD)))
    sums = publish(sums, lake, GOLD, SUMS)

    mean = F.sum("price_sum") / F.sum("sales_count")
    pstats = (sums.groupBy(areas.AREA, "borough_name")
              .agg(F.min("neighborhood").alias("neighborhood"), mean.alias("avg_sale_price"),
                   F.sum("sales_count").alias("sales_count")))
    prices = sums.groupBy("borough_name").agg(F.round(mean, 2).alias("avg_property_price"))
    listings = read_table(spark, SILVER, "listings")
    nstats = areas.neighborhood_stats_keyed(listings)
    revenue = boroughs.borough_revenue(listings, settings.revenue_occupancy)
    publish(pstats.select(*areas.PROPERTY_STATS_COLUMNS), lake, GOLD, "property_stats")
    publish(boroughs.return_on_prices(revenue, prices), lake, GOLD, "property_revenue")
    publish(areas.rental_yield_by_area(nstats, pstats, settings.yield_occupancy), lake, GOLD, "rental_yield")
    return publish(areas.investment_opportunities(pstats, nstats, settings.yield_occupancy), lake, GOLD,
                   "investment_opportunities")
