"""Every job with a SQL statement of its result gives the same rows as DuckDB
running that statement over the same raw tables."""

from __future__ import annotations

import pytest

from estatelake.jobs import gold, reports, silver, snapshots
from estatelake.plans import duckdb_sql as Q
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

CASES = {
    "clean_listings": (silver.clean_listings, Q.CLEAN_LISTINGS_SQL),
    "clean_property_sales": (silver.clean_property_sales, Q.CLEAN_PROPERTY_SALES_SQL),
    "clean_weather": (silver.clean_weather, Q.CLEAN_WEATHER_SQL),
    "borough_sale_prices": (gold.borough_sale_prices, Q.BOROUGH_SALE_PRICES_SQL),
    "borough_revenue": (gold.borough_revenue, Q.BOROUGH_REVENUE_SQL),
    "property_revenue": (gold.property_revenue, Q.PROPERTY_REVENUE_SQL),
    "borough_roi_bands": (gold.borough_roi_bands, Q.BOROUGH_ROI_BANDS_SQL),
    "neighborhood_stats": (gold.neighborhood_stats, Q.NEIGHBORHOOD_STATS_SQL),
    "property_stats": (gold.property_stats, Q.PROPERTY_STATS_SQL),
    "rental_yield_by_area": (gold.rental_yield_by_area, Q.RENTAL_YIELD_BY_AREA_SQL),
    "investment_opportunities": (gold.investment_opportunities, Q.INVESTMENT_OPPORTUNITIES_SQL),
    "yield_bands": (gold.yield_bands, Q.YIELD_BANDS_SQL),
    "area_scorecard": (gold.area_scorecard, Q.AREA_SCORECARD_SQL),
    "high_demand_neighborhoods": (gold.high_demand_neighborhoods, Q.HIGH_DEMAND_NEIGHBORHOODS_SQL),
    "top_areas_by_yield": (gold.top_areas_by_yield, Q.TOP_AREAS_BY_YIELD_SQL),
    "top_areas_by_occupancy": (gold.top_areas_by_occupancy, Q.TOP_AREAS_BY_OCCUPANCY_SQL),
    "top_areas_by_score": (gold.top_areas_by_score, Q.TOP_AREAS_BY_SCORE_SQL),
    "top_properties": (gold.top_properties, Q.TOP_PROPERTIES_SQL),
    "ranked_properties": (gold.ranked_properties, Q.RANKED_PROPERTIES_SQL),
    "sale_price_gaps": (gold.sale_price_gaps, Q.SALE_PRICE_GAPS_SQL),
    "top_listings": (gold.top_listings, Q.TOP_LISTINGS_SQL),
    "ranked_listings": (gold.ranked_listings, Q.RANKED_LISTINGS_SQL),
    "listing_price_gaps": (gold.listing_price_gaps, Q.LISTING_PRICE_GAPS_SQL),
    "unmatched_areas": (gold.unmatched_areas, Q.UNMATCHED_AREAS_SQL),
    "neighbourhood_spellings": (gold.neighbourhood_spellings, Q.NEIGHBOURHOOD_SPELLINGS_SQL),
    "rental_pair_counts": (gold.rental_pair_counts, Q.RENTAL_PAIR_COUNTS_SQL),
    "area_host_concentration": (gold.area_host_concentration, Q.AREA_HOST_CONCENTRATION_SQL),
    "host_portfolio_returns": (gold.host_portfolio_returns, Q.HOST_PORTFOLIO_RETURNS_SQL),
    "weather_trends": (gold.weather_trends, Q.WEATHER_TRENDS_SQL),
    "seasonal_trends": (gold.seasonal_trends, Q.SEASONAL_TRENDS_SQL),
    "peak_months": (gold.peak_months, Q.PEAK_MONTHS_SQL),
    "off_season_months": (gold.off_season_months, Q.OFF_SEASON_MONTHS_SQL),
    "property_types": (gold.property_types, Q.PROPERTY_TYPES_SQL),
    "daily_sales_weather": (gold.daily_sales_weather, Q.DAILY_SALES_WEATHER_SQL),
    "monthly_sales_weather": (gold.monthly_sales_weather, Q.MONTHLY_SALES_WEATHER_SQL),
    "weather_gaps": (gold.weather_gaps, Q.WEATHER_GAPS_SQL),
    "monthly_sales": (reports.monthly_sales, Q.MONTHLY_SALES_SQL),
    "yearly_borough_prices": (reports.yearly_borough_prices, Q.YEARLY_BOROUGH_PRICES_SQL),
    "yearly_area_prices": (reports.yearly_area_prices, Q.YEARLY_AREA_PRICES_SQL),
    "building_class_prices": (reports.building_class_prices, Q.BUILDING_CLASS_PRICES_SQL),
    "area_vs_borough_price_change": (reports.area_vs_borough_price_change, Q.AREA_VS_BOROUGH_PRICE_CHANGE_SQL),
    "room_type_prices": (reports.room_type_prices, Q.ROOM_TYPE_PRICES_SQL),
    "rejected_listings": (silver.rejected_listings, Q.REJECTED_LISTINGS_SQL),
    "rejected_sales": (silver.rejected_sales, Q.REJECTED_SALES_SQL),
    "rejected_weather_rows": (silver.rejected_weather_rows, Q.REJECTED_WEATHER_ROWS_SQL),
    "cleaning_summary": (silver.cleaning_summary, Q.CLEANING_SUMMARY_SQL),
    "latest_listing_snapshot": (snapshots.latest_listing_snapshot, Q.LATEST_LISTING_SNAPSHOT_SQL),
    "listing_history": (snapshots.listing_history, Q.LISTING_HISTORY_SQL),
    "area_supply_growth": (reports.area_supply_growth, Q.AREA_SUPPLY_GROWTH_SQL),
    "resale_gains": (reports.resale_gains, Q.RESALE_GAINS_SQL),
    "comparable_sale_values": (reports.comparable_sale_values, Q.COMPARABLE_SALE_VALUES_SQL),
    "sales_totals_by_level": (reports.sales_totals_by_level, Q.SALES_TOTALS_BY_LEVEL_SQL),
    "sales_last_known_weather": (reports.sales_last_known_weather, Q.SALES_LAST_KNOWN_WEATHER_SQL),
    "listing_review_velocity": (snapshots.listing_review_velocity, Q.LISTING_REVIEW_VELOCITY_SQL),
}

ORDERED = {"peak_months"}
# Among rows tied on id and latest scrape time, which one is kept is open.
COMPARED_COLUMNS = {"latest_listing_snapshot": ["id", "last_scraped"]}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_dir, folder, name):
    job, sql = CASES[name]
    source = f"{data_dir}/{folder}"
    result = job(spark, source)
    if name in COMPARED_COLUMNS:
        cols = COMPARED_COLUMNS[name]
        result = result.select(*cols)
        sql = f"SELECT {', '.join(cols)} FROM ({sql})"
    actual = spark_rows(result)
    expected = duckdb_rows(sql, source)
    assert len(expected[1]) > 0, "the statement returned no rows"
    assert_same_rows(actual, expected, ordered=name in ORDERED)
