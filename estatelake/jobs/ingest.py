"""Bronze ingest: land raw files as registered bronze tables, values unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.sources.csv import read_csv, read_csv_sanitized
from estatelake.sources.schemas import LISTINGS_SCHEMA, PROPERTY_SALES_SCHEMA
from estatelake.sources.tables import BRONZE, Lakehouse, publish
from estatelake.sources.workbook import read_workbooks


def ingest_listings(spark: SparkSession, landing_path: str, lake: Lakehouse) -> DataFrame:
    """Listings CSV files (header names as they are, the listings schema) to
    ``bronze.listings``; an incompatible stored schema is refused."""
    return publish(read_csv(spark, landing_path, LISTINGS_SCHEMA), lake, BRONZE, "listings",
                   schema_mode="enforce")


def ingest_property_sales(spark: SparkSession, landing_path: str, lake: Lakehouse) -> DataFrame:
    """Sales CSV files with sanitised header names to ``bronze.property_sales``,
    merging the schema with any earlier version."""
    return publish(read_csv_sanitized(spark, landing_path, PROPERTY_SALES_SCHEMA), lake, BRONZE,
                   "property_sales", schema_mode="merge")


def ingest_weather_workbooks(spark: SparkSession, landing_path: str, lake: Lakehouse) -> DataFrame:
    """First-sheet rows of every weather workbook, as text, to ``bronze.weather``;
    an incompatible stored schema is refused."""
    return publish(read_workbooks(spark, landing_path), lake, BRONZE, "weather", schema_mode="enforce")
