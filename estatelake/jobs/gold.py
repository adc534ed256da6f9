"""Gold jobs: borough ROI, area statistics and yields, seasonal trends and
rankings.  Jobs that are pipeline steps store their result in the gold layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs.inputs import silver_listings, silver_sales, silver_weather
from estatelake.plans import areas, boroughs, rankings, seasonal
from estatelake.sources.tables import GOLD, publish, session_lakehouse


def _store(df: DataFrame, name: str) -> DataFrame:
    return publish(df, session_lakehouse(df.sparkSession), GOLD, name)


def _stats(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    return (areas.neighborhood_stats_keyed(silver_listings(spark, source_dir)),
            areas.property_stats_keyed(silver_sales(spark, source_dir)))


def opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-area investment metrics (the base of every area and item ranking)."""
    nstats, pstats = _stats(spark, source_dir)
    return areas.investment_opportunities(pstats, nstats)


# ------------------------------------------------------------------ borough

def borough_sale_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean cleaned sale price per borough name, rounded to cents."""
    return boroughs.borough_sale_prices(silver_sales(spark, source_dir))


def borough_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per borough: rounded mean nightly price and availability, and estimated annual revenue."""
    return boroughs.borough_revenue(silver_listings(spark, source_dir))


def property_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borough ROI, stored as ``gold.property_revenue``."""
    return _store(boroughs.property_revenue(silver_listings(spark, source_dir),
                                            silver_sales(spark, source_dir)), "property_revenue")


def borough_roi_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borough ROI with its Low/Moderate/Good/High band."""
    return boroughs.borough_roi_bands(boroughs.property_revenue(
        silver_listings(spark, source_dir), silver_sales(spark, source_dir)))


# -------------------------------------------------------------------- areas

def neighborhood_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing count and mean price, reviews and availability per rental area; stored in gold."""
    return _store(areas.neighborhood_stats(silver_listings(spark, source_dir)), "neighborhood_stats")


def property_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count and mean sale price per sales area; stored in gold."""
    return _store(areas.property_stats(silver_sales(spark, source_dir)), "property_stats")


def rental_yield_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Area rental yield, stored as ``gold.rental_yield``."""
    nstats, pstats = _stats(spark, source_dir)
    return _store(areas.rental_yield_by_area(nstats, pstats), "rental_yield")


def investment_opportunities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yield, price-to-rent and occupancy per matched area; stored in gold."""
    return _store(opportunities(spark, source_dir), "investment_opportunities")


def yield_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each matched area's rental yield with its band."""
    return areas.yield_bands(opportunities(spark, source_dir))


def area_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every matched area with all metrics, the investment score and the yield band."""
    return areas.area_scorecard(opportunities(spark, source_dir))


def unmatched_areas(spark: SparkSession, source_dir: str) -> DataFrame:
    """Areas found only among listings or only among sales, with their row counts."""
    nstats, pstats = _stats(spark, source_dir)
    return areas.unmatched_areas(nstats, pstats)


def area_host_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rental area: listings, hosts and the largest host's share."""
    return areas.area_host_concentration(silver_listings(spark, source_dir))


def host_portfolio_returns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per host with two or more current listings: yearly rent against area sale prices."""
    return areas.host_portfolio_returns(silver_listings(spark, source_dir), silver_sales(spark, source_dir))


def neighbourhood_spellings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw spelling of each area name, per side and borough, with its row count."""
    return areas.neighbourhood_spellings(silver_listings(spark, source_dir), silver_sales(spark, source_dir))


# ----------------------------------------------------------------- rankings

def high_demand_neighborhoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten areas with the most listings, then the highest mean price; stored in gold."""
    return _store(rankings.high_demand_neighborhoods(areas.neighborhood_stats(silver_listings(spark, source_dir))),
                  "high_demand_neighborhoods")


def top_areas_by_yield(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten areas with the highest rental yield."""
    return rankings.top_areas_by_yield(opportunities(spark, source_dir))


def top_areas_by_occupancy(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten areas with the highest occupancy rate, then the most listings."""
    return rankings.top_areas_by_occupancy(opportunities(spark, source_dir))


def top_areas_by_score(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten areas with the highest investment score."""
    return rankings.top_areas_by_score(opportunities(spark, source_dir))


def top_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-scoring sales among the top three of each area name; stored in gold."""
    return _store(rankings.top_properties(silver_sales(spark, source_dir), opportunities(spark, source_dir)),
                  "top_properties")


def ranked_properties(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale ranked in the top three of its area name by property score."""
    return rankings.ranked_properties(silver_sales(spark, source_dir), opportunities(spark, source_dir))


def sale_price_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each matched sale's distance from its area's mean sale price, in percent."""
    return rankings.sale_price_gaps(silver_sales(spark, source_dir), opportunities(spark, source_dir))


def top_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best-scoring listings among the top three of each area name; stored in gold."""
    return _store(rankings.top_listings(silver_listings(spark, source_dir), opportunities(spark, source_dir)),
                  "top_listings")


def ranked_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing ranked in the top three of its area name by listing score."""
    return rankings.ranked_listings(silver_listings(spark, source_dir), opportunities(spark, source_dir))


def listing_price_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each matched listing's distance from its area's mean nightly price, in percent."""
    return rankings.listing_price_gaps(silver_listings(spark, source_dir), opportunities(spark, source_dir))


# ------------------------------------------------------------------ seasons

def rental_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listings, sales and listing-sale pairs per matched area."""
    return seasonal.rental_pair_counts(silver_listings(spark, source_dir), silver_sales(spark, source_dir))


def weather_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean daily temperatures per season and calendar month; stored in gold."""
    return _store(seasonal.weather_trends(silver_weather(spark, source_dir)), "weather_trends")


def _seasonal_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasonal.seasonal_trends(silver_listings(spark, source_dir), silver_sales(spark, source_dir),
                                    silver_weather(spark, source_dir))


def seasonal_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing price, temperature and listing-sale pairs per season and month of sale; stored in gold."""
    return _store(_seasonal_trends(spark, source_dir), "seasonal_trends")


def peak_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seasonal trend rows numbered from the busiest month."""
    return rankings.peak_months(_seasonal_trends(spark, source_dir))


def off_season_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The three seasonal trend rows with the fewest listing-sale pairs."""
    return rankings.off_season_months(_seasonal_trends(spark, source_dir))


def property_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing-sale pairs per building class in the ten high-demand areas."""
    listings = silver_listings(spark, source_dir)
    top = rankings.high_demand_neighborhoods(areas.neighborhood_stats(listings))
    return seasonal.property_types(listings, silver_sales(spark, source_dir), top)


def daily_sales_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sale count and mean price beside the day's mean temperature."""
    return seasonal.daily_sales_weather(silver_sales(spark, source_dir), silver_weather(spark, source_dir))


def monthly_sales_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales and temperature per calendar month, years pooled."""
    return seasonal.monthly_sales_weather(silver_sales(spark, source_dir), silver_weather(spark, source_dir))


def weather_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days inside the weather record's span with no valid weather row."""
    return seasonal.weather_gaps(silver_weather(spark, source_dir))
