"""Report jobs over silver sales and listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs.inputs import silver_listings, silver_sales, silver_weather
from estatelake.plans import change_points, comparables, histories, reports, seasonal


def monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sale count, total and mean price per borough."""
    return reports.monthly_sales(silver_sales(spark, source_dir))


def yearly_borough_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sale count and mean price per borough."""
    return reports.yearly_borough_prices(silver_sales(spark, source_dir))


def yearly_area_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly mean sale price per area with the change from the previous year."""
    return reports.yearly_area_prices(silver_sales(spark, source_dir))


def area_vs_borough_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly area price change against its borough's, flagging gaps above 20 points."""
    return reports.area_vs_borough_price_change(silver_sales(spark, source_dir))


def building_class_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sale count and mean price per borough and building class."""
    return reports.building_class_prices(silver_sales(spark, source_dir))


def room_type_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing count, mean price and availability per borough and room type."""
    return reports.room_type_prices(silver_listings(spark, source_dir))


def approx_sale_price_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate sale price quartiles per borough (1% rank error)."""
    return reports.approx_sale_price_quantiles(silver_sales(spark, source_dir))


def approx_area_median_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median sale price per sales area."""
    return reports.approx_area_median_prices(silver_sales(spark, source_dir))


def approx_area_median_rents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate median nightly price per rental area."""
    return reports.approx_area_median_rents(silver_listings(spark, source_dir))


def approx_distinct_addresses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct sold addresses per borough."""
    return reports.approx_distinct_addresses(silver_sales(spark, source_dir))


def trimmed_area_sale_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per sales area, the mean sale price after iterative outlier removal."""
    return reports.trimmed_area_sale_prices(silver_sales(spark, source_dir))


def area_supply_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per rental area and month: listings that appear, all so far, and the growth."""
    return histories.area_supply_growth(silver_listings(spark, source_dir))


def resale_gains(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each resale of a property gained over the sale before it."""
    return histories.resale_gains(silver_sales(spark, source_dir))


def comparable_sale_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every sale beside the value that comparable sales of the year before give it."""
    return comparables.comparable_sale_values(silver_sales(spark, source_dir))


def nearest_comparable_rents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every listing's price beside the mean of its ten nearest of the same room type."""
    return comparables.nearest_comparable_rents(silver_listings(spark, source_dir))


def mix_adjusted_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly price index per borough, adjusted for what was sold."""
    return comparables.mix_adjusted_price_index(silver_sales(spark, source_dir))


def sales_totals_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals and subtotals by place, building class and year."""
    return reports.sales_totals_by_level(silver_sales(spark, source_dir))


def sales_last_known_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dated sale with the latest valid weather up to its day."""
    return seasonal.sales_last_known_weather(silver_sales(spark, source_dir), silver_weather(spark, source_dir))


def price_change_points(spark: SparkSession, source_dir: str) -> DataFrame:
    """Periods of steady price level per area, and the changes between them."""
    return change_points.price_change_points(silver_sales(spark, source_dir))
