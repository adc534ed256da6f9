"""Area statistics and the area-level investment marts.

An area is the pair (normalised name, borough).  Listings and sales are
aggregated per area first (Spark combines map-side, so a hot area never
concentrates raw rows in one task), and only the per-area aggregates are
joined.  The aggregates keep their grouping key as the join key, so the join
can reuse the aggregation's hash partitioning, or be broadcast by adaptive
execution once the real aggregate size is known.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions import metrics as M
from estatelake.functions.areas import area_name

AREA = "_area"

NEIGHBORHOOD_STATS_COLUMNS = ("neighbourhood", "neighbourhood_group", "listing_count",
                              "avg_rental_price", "avg_reviews", "avg_availability")
PROPERTY_STATS_COLUMNS = ("neighborhood", "borough_name", "avg_sale_price", "sales_count")
OPPORTUNITY_COLUMNS = ("neighborhood", "borough_name", "avg_sale_price", "avg_rental_price",
                       "rental_yield", "price_to_rent_ratio", "occupancy_rate",
                       "listing_count", "sales_count")


def neighborhood_stats_keyed(listings: DataFrame) -> DataFrame:
    """Per listing area: listing count and unrounded mean price, reviews and
    availability, with the normalised name kept in ``_area``.  The area label
    is the smallest raw spelling; NULL names form one area per borough."""
    return (listings.groupBy(area_name(F.col("neighbourhood")).alias(AREA), "neighbourhood_group")
            .agg(F.min("neighbourhood").alias("neighbourhood"),
                 F.count(F.lit(1)).alias("listing_count"),
                 F.avg("price").alias("avg_rental_price"),
                 F.avg("number_of_reviews").alias("avg_reviews"),
                 F.avg("availability_365").alias("avg_availability")))


def neighborhood_stats(listings: DataFrame) -> DataFrame:
    """Listing count and mean price, reviews and availability per rental area."""
    return neighborhood_stats_keyed(listings).select(*NEIGHBORHOOD_STATS_COLUMNS)


def property_stats_keyed(sales: DataFrame) -> DataFrame:
    """Per sales area: count and unrounded mean sale price, name key in ``_area``."""
    return (sales.groupBy(area_name(F.col("neighborhood")).alias(AREA), "borough_name")
            .agg(F.min("neighborhood").alias("neighborhood"),
                 F.avg("sale_price").alias("avg_sale_price"),
                 F.count(F.lit(1)).alias("sales_count")))


def property_stats(sales: DataFrame) -> DataFrame:
    """Sale count and mean sale price per sales area."""
    return property_stats_keyed(sales).select(*PROPERTY_STATS_COLUMNS)


def _with_key(stats: DataFrame, name_col: str) -> DataFrame:
    return stats if AREA in stats.columns else stats.withColumn(AREA, area_name(F.col(name_col)))


def matched_areas(nstats: DataFrame, pstats: DataFrame) -> DataFrame:
    """Listing and sale statistics of the same area: equal, non-NULL normalised
    names and the listing borough equal to the sale borough name."""
    n = _with_key(nstats, "neighbourhood").alias("n")
    p = _with_key(pstats, "neighborhood").alias("p")
    cond = (F.col(f"n.{AREA}") == F.col(f"p.{AREA}")) & (F.col("n.neighbourhood_group") == F.col("p.borough_name"))
    return n.join(p, cond, "inner")


def rental_yield_by_area(nstats: DataFrame, pstats: DataFrame,
                         occupancy: float = M.YIELD_OCCUPANCY) -> DataFrame:
    """Gross rental yield per matched area."""
    j = matched_areas(nstats, pstats)
    return j.select(
        F.col("n.neighbourhood").alias("neighbourhood"),
        F.col("n.neighbourhood_group").alias("neighbourhood_group"),
        F.col("n.avg_rental_price").alias("avg_rental_price"),
        F.col("p.avg_sale_price").alias("avg_sale_price"),
        M.rental_yield(F.col("n.avg_rental_price"), F.col("p.avg_sale_price"), occupancy).alias("rental_yield"),
    )


def investment_opportunities(pstats: DataFrame, nstats: DataFrame,
                             occupancy: float = M.YIELD_OCCUPANCY) -> DataFrame:
    """Yield, price-to-rent ratio and occupancy per matched area (unrounded)."""
    j = matched_areas(nstats, pstats)
    rent, sale = F.col("n.avg_rental_price"), F.col("p.avg_sale_price")
    return j.select(
        F.col("p.neighborhood").alias("neighborhood"),
        F.col("p.borough_name").alias("borough_name"),
        sale.alias("avg_sale_price"),
        rent.alias("avg_rental_price"),
        M.rental_yield(rent, sale, occupancy).alias("rental_yield"),
        M.price_to_rent(sale, rent).alias("price_to_rent_ratio"),
        M.occupancy_rate(F.col("n.avg_availability")).alias("occupancy_rate"),
        F.col("n.listing_count").alias("listing_count"),
        F.col("p.sales_count").alias("sales_count"),
    )


def with_investment_score(opps: DataFrame) -> DataFrame:
    """Add the combined score of yield, inverse price-to-rent and occupancy."""
    return opps.withColumn("investment_score", M.investment_score(
        F.col("rental_yield"), F.col("price_to_rent_ratio"), F.col("occupancy_rate")))


def yield_bands(opps: DataFrame) -> DataFrame:
    """Each area's rental yield with its Low/Moderate/Good/High band."""
    return opps.select("neighborhood", "borough_name", "rental_yield",
                       M.yield_band(F.col("rental_yield")).alias("yield_band"))


def area_scorecard(opps: DataFrame) -> DataFrame:
    """Every matched area with all metrics, the investment score and yield band."""
    return with_investment_score(opps).withColumn("yield_band", M.yield_band(F.col("rental_yield")))


def unmatched_areas(nstats: DataFrame, pstats: DataFrame) -> DataFrame:
    """Areas found on only one side of the listing-sale area match."""
    n = _with_key(nstats, "neighbourhood")
    p = _with_key(pstats, "neighborhood")
    keys_n = n.select(F.col(AREA).alias("k_area"), F.col("neighbourhood_group").alias("k_borough"))
    keys_p = p.select(F.col(AREA).alias("k_area"), F.col("borough_name").alias("k_borough"))
    only_n = (n.join(keys_p, (n[AREA] == keys_p["k_area"]) & (n["neighbourhood_group"] == keys_p["k_borough"]),
                     "left_anti")
              .select(F.lit("listings_only").alias("side"), F.col(AREA).alias("area_name"),
                      F.col("neighbourhood_group").alias("borough"),
                      F.col("listing_count").alias("row_count")))
    only_p = (p.join(keys_n, (p[AREA] == keys_n["k_area"]) & (p["borough_name"] == keys_n["k_borough"]),
                     "left_anti")
              .select(F.lit("sales_only").alias("side"), F.col(AREA).alias("area_name"),
                      F.col("borough_name").alias("borough"),
                      F.col("sales_count").alias("row_count")))
    return only_n.unionByName(only_p)


def neighbourhood_spellings(listings: DataFrame, sales: DataFrame) -> DataFrame:
    """Every raw spelling of each area name on both sides, with its row count."""
    lst = (listings.filter(F.col("neighbourhood").isNotNull())
           .groupBy(F.col("neighbourhood_group").alias("borough"), F.col("neighbourhood").alias("spelling"))
           .agg(F.count(F.lit(1)).alias("row_count"))
           .withColumn("source", F.lit("listings")))
    sal = (sales.filter(F.col("neighborhood").isNotNull())
           .groupBy(F.col("borough_name").alias("borough"), F.col("neighborhood").alias("spelling"))
           .agg(F.count(F.lit(1)).alias("row_count"))
           .withColumn("source", F.lit("sales")))
    return (lst.unionByName(sal)
            .select("source", "borough", "spelling", area_name(F.col("spelling")).alias("area_name"),
                    "row_count"))


def area_host_concentration(listings: DataFrame) -> DataFrame:
    """Per rental area: listings, distinct hosts, and the largest host's
    listing count and share, to flag areas dominated by one operator.

    Counts per (area, host) are combined map-side before the shuffle, so a
    host owning a large share of all listings never concentrates in one task.
    """
    per_host = (listings.filter(F.col("neighbourhood").isNotNull())
                .groupBy(area_name(F.col("neighbourhood")).alias("area_name"), "neighbourhood_group", "host_id")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (per_host.groupBy("area_name", "neighbourhood_group")
            .agg(F.sum("_n").alias("listing_count"), F.count(F.lit(1)).alias("host_count"),
                 F.max("_n").alias("top_host_listings"))
            .withColumn("top_host_share", F.col("top_host_listings") / F.col("listing_count")))


def host_portfolio_returns(listings: DataFrame, sales: DataFrame, occupancy: float = M.YIELD_OCCUPANCY,
                           min_listings: int = 2) -> DataFrame:
    """Per host with at least ``min_listings`` current listings in areas with
    sales: the listings' estimated yearly rent (nightly price x 365 x
    occupancy), the summed mean sale price of their areas, and the portfolio
    yield in percent, to compare operators.

    A listing's current row is its latest scrape (the highest price among
    rows scraped at the same time).  Per-id and per-host reductions are
    partial aggregates, so a host owning a large share of all listings costs
    one row per task.
    """
    order = F.struct(F.col("last_scraped").isNotNull(), F.col("last_scraped"), F.col("price"))
    current = (listings.filter(F.col("neighbourhood").isNotNull())
               .groupBy("id")
               .agg(F.max_by(F.struct(F.col("host_id"), area_name(F.col("neighbourhood")).alias(AREA),
                                      F.col("neighbourhood_group"), F.col("price")), order).alias("_c"))
               .select("_c.*"))
    prices = property_stats_keyed(sales).select(AREA, F.col("borough_name").alias("neighbourhood_group"),
                                                "avg_sale_price")
    held = current.join(prices, [AREA, "neighbourhood_group"])
    return (held.groupBy("host_id")
            .agg(F.count(F.lit(1)).alias("listing_count"),
                 F.sum(F.col("price").cast("double") * M.DAYS_PER_YEAR * F.lit(occupancy)).alias("yearly_rent"),
                 F.sum("avg_sale_price").alias("property_value"))
            .filter(F.col("listing_count") >= min_listings)
            .withColumn("portfolio_yield", F.try_divide(F.col("yearly_rent"), F.col("property_value")) * 100))
