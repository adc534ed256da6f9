"""Access to the raw input tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LISTINGS = "listings"
PROPERTY_SALES = "property_sales"
WEATHER_SHEET = "weather_sheet"


def raw_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def raw_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, LISTINGS)


def raw_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, PROPERTY_SALES)


def raw_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return raw_table(spark, source_dir, WEATHER_SHEET)
