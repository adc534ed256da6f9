"""Rankings of areas, sold properties and listings.

Area rankings are top-n cuts of small per-area tables.  Property and listing
rankings attach area metrics to every sale or listing (a many-to-one join onto
the per-area table), score each row, rank rows within their normalised area
name (a name shared by two boroughs shares one ranking), keep ranks 1..k and
finally cut the overall top n.  Every final sort breaks remaining ties by the
other output columns, so the cut is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions import metrics as M
from estatelake.functions.areas import area_name
from estatelake.operators.ranking import bottom_n, rank_within, top_n
from estatelake.plans.areas import with_investment_score

TOP_PROPERTY_COLUMNS = ("address", "neighborhood", "borough_name", "sale_price",
                        "building_class_category", "rental_yield", "price_to_rent_ratio",
                        "occupancy_rate", "property_score")
RANKED_LISTING_COLUMNS = ("id", "name", "neighbourhood", "neighbourhood_group", "price", "room_type",
                          "rental_yield", "occupancy_rate", "number_of_reviews", "airbnb_score", "rank")


def high_demand_neighborhoods(nstats: DataFrame, n: int = 10) -> DataFrame:
    """The n areas with the most listings, then the highest mean price."""
    return top_n(nstats, ["listing_count", "avg_rental_price"], n)


def top_areas_by_yield(opps: DataFrame, n: int = 10) -> DataFrame:
    return top_n(opps, ["rental_yield"], n)


def top_areas_by_occupancy(opps: DataFrame, n: int = 10) -> DataFrame:
    return top_n(opps, ["occupancy_rate", "listing_count"], n)


def top_areas_by_score(opps: DataFrame, n: int = 10) -> DataFrame:
    return top_n(with_investment_score(opps), ["investment_score"], n)


# ---------------------------------------------------------------- properties

def sale_scores(sales: DataFrame, opps: DataFrame) -> DataFrame:
    """Every sale of a matched area with the area's metrics, its price gap to
    the area mean and its property score.  Internal column ``_area`` holds the
    normalised name."""
    s = sales.withColumn("_area", area_name(F.col("neighborhood"))).alias("s")
    o = (opps.withColumn("_area", area_name(F.col("neighborhood")))
         .select("_area", "borough_name", F.col("avg_sale_price").alias("area_avg_sale_price"),
                 "rental_yield", "price_to_rent_ratio", "occupancy_rate").alias("o"))
    j = s.join(o, (F.col("s._area") == F.col("o._area")) & (F.col("s.borough_name") == F.col("o.borough_name")))
    gap = M.price_difference_pct(F.col("s.sale_price"), F.col("o.area_avg_sale_price"))
    return j.select(
        F.col("s._area").alias("_area"),
        *[F.col(f"s.{c}").alias(c) for c in sales.columns],
        F.col("o.area_avg_sale_price").alias("area_avg_sale_price"),
        "o.rental_yield", "o.price_to_rent_ratio", "o.occupancy_rate",
        gap.alias("price_difference_percentage"),
    ).withColumn("property_score", M.property_score(
        F.col("rental_yield"), F.col("price_to_rent_ratio"), F.col("occupancy_rate"),
        F.col("price_difference_percentage")))


def _rank_groups(borough_col: str, within_borough: bool) -> list[str]:
    """Rank within the normalised area name alone (a name in two boroughs shares
    one ranking), or within name and borough."""
    return ["_area", borough_col] if within_borough else ["_area"]


def ranked_properties(sales: DataFrame, opps: DataFrame, k: int = 3,
                      within_borough: bool = False) -> DataFrame:
    """Sold properties ranked 1..k within their area name by property score."""
    ranked = rank_within(sale_scores(sales, opps), _rank_groups("borough_name", within_borough),
                         "property_score", k)
    return ranked.select(*TOP_PROPERTY_COLUMNS, "rank")


def top_properties(sales: DataFrame, opps: DataFrame, k: int = 3, n: int = 10,
                   within_borough: bool = False) -> DataFrame:
    """The n best-scoring sales among the top k of each area name."""
    ranked = rank_within(sale_scores(sales, opps), _rank_groups("borough_name", within_borough),
                         "property_score", k)
    return top_n(ranked.select(*TOP_PROPERTY_COLUMNS), ["property_score"], n)


def sale_price_gaps(sales: DataFrame, opps: DataFrame) -> DataFrame:
    """Each matched sale's distance from its area's mean sale price, in percent."""
    return sale_scores(sales, opps).select(
        "address", "neighborhood", "borough_name", "sale_price",
        F.col("area_avg_sale_price").alias("avg_sale_price"), "price_difference_percentage")


# ------------------------------------------------------------------ listings

def listing_scores(listings: DataFrame, opps: DataFrame) -> DataFrame:
    """Every listing of a matched area with all area metrics, its price gap to
    the area's mean nightly price and its listing score."""
    lcols = listings.columns
    s = listings.withColumn("_area", area_name(F.col("neighbourhood"))).alias("l")
    o = opps.withColumn("_area", area_name(F.col("neighborhood"))).alias("o")
    j = s.join(o, (F.col("l._area") == F.col("o._area"))
               & (F.col("l.neighbourhood_group") == F.col("o.borough_name")))
    gap = M.price_difference_pct(F.col("l.price"), F.col("o.avg_rental_price"))
    out = j.select(
        F.col("l._area").alias("_area"),
        *[F.col(f"l.{c}").alias(c) for c in lcols],
        *[F.col(f"o.{c}").alias(c) for c in opps.columns],
        gap.alias("price_difference_percentage"),
    )
    return out.withColumn("airbnb_score", M.listing_score(
        F.col("rental_yield"), F.col("occupancy_rate"), F.col("number_of_reviews"),
        F.col("price_difference_percentage")))


def ranked_listings(listings: DataFrame, opps: DataFrame, k: int = 3,
                    within_borough: bool = False) -> DataFrame:
    """Listings ranked 1..k within their area name by listing score."""
    ranked = rank_within(listing_scores(listings, opps), _rank_groups("neighbourhood_group", within_borough),
                         "airbnb_score", k)
    return ranked.select(*RANKED_LISTING_COLUMNS)


def top_listings(listings: DataFrame, opps: DataFrame, k: int = 3, n: int = 10,
                 within_borough: bool = False) -> DataFrame:
    """The n best-scoring listings among the top k of each area name, with every
    listing and area column, the price gap, the score and the rank."""
    ranked = rank_within(listing_scores(listings, opps), _rank_groups("neighbourhood_group", within_borough),
                         "airbnb_score", k)
    return top_n(ranked.drop("_area"), ["airbnb_score"], n)


def listing_price_gaps(listings: DataFrame, opps: DataFrame) -> DataFrame:
    """Each matched listing's distance from its area's mean nightly price, in percent."""
    return listing_scores(listings, opps).select(
        "id", "neighbourhood", "neighbourhood_group", "price", "avg_rental_price",
        "price_difference_percentage")


# ------------------------------------------------------------------- seasons

def peak_months(trends: DataFrame) -> DataFrame:
    """Seasonal trend rows numbered from the most to the fewest listing-sale pairs.

    The trend table has at most one row per calendar month, so numbering it
    in one window partition is bounded work.
    """
    order = [F.col("rental_count").desc_nulls_last()] + [
        F.col(c).asc_nulls_first() for c in ("season", "month", "avg_rental_price", "avg_temperature")]
    w = Window.orderBy(*order)
    return (trends.withColumn("position", F.row_number().over(w))
            .select("position", "season", "month", "avg_rental_price", "avg_temperature", "rental_count")
            .orderBy("position"))


def off_season_months(trends: DataFrame, n: int = 3) -> DataFrame:
    """The n trend rows with the fewest listing-sale pairs."""
    return bottom_n(trends.select("season", "month", "avg_rental_price", "avg_temperature", "rental_count"),
                    ["rental_count"], n)
