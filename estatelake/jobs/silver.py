"""Silver jobs: clean each raw table, store it, and quarantine rejected rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.jobs.inputs import AS_OF, silver_listings, silver_sales, silver_weather
from estatelake.plans import cleaning
from estatelake.plans.cleaning import (listing_outcome_counts, rejected, sales_outcome_counts, tag_listings,
                                       tag_sales, tag_weather, weather_outcome_counts)
from estatelake.sources.raw import LISTINGS, PROPERTY_SALES, WEATHER_SHEET, raw_listings, raw_sales, raw_weather
from estatelake.sources.schemas import SALES_COPY_KEY
from estatelake.sources.tables import SILVER, Lakehouse, publish, session_lakehouse

QUARANTINE = "quarantine"


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw listings and store them as ``silver.listings``."""
    return publish(silver_listings(spark, source_dir), session_lakehouse(spark), SILVER, "listings")


def clean_property_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean raw sales and store them as ``silver.property_sales``."""
    return publish(silver_sales(spark, source_dir), session_lakehouse(spark), SILVER, "property_sales")


def clean_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the weather sheet rows and store them as ``silver.weather``."""
    return publish(silver_weather(spark, source_dir), session_lakehouse(spark), SILVER, "weather")


def store_weather(raw: DataFrame, lake: Lakehouse, skip_rows: int = cleaning.DEFAULT_SKIP_ROWS) -> DataFrame:
    """Clean the sheet rows ``raw`` and store them as ``silver.weather``, further measures included."""
    return publish(cleaning.clean_weather(raw, skip_rows), lake, SILVER, "weather")


def tagged_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_listings(raw_listings(spark, source_dir))


def tagged_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_sales(raw_sales(spark, source_dir), as_of=AS_OF, copy_key=SALES_COPY_KEY)


def tagged_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    return tag_weather(raw_weather(spark, source_dir))


def rejected_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every discarded raw listing with its reason in ``quarantine.listings``."""
    return publish(rejected(tagged_listings(spark, source_dir)), session_lakehouse(spark),
                   QUARANTINE, "listings")


def rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every discarded raw sale with its reason in ``quarantine.property_sales``."""
    return publish(rejected(tagged_sales(spark, source_dir)), session_lakehouse(spark),
                   QUARANTINE, "property_sales")


def rejected_weather_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every discarded weather row with its reason in ``quarantine.weather``."""
    return publish(rejected(tagged_weather(spark, source_dir)), session_lakehouse(spark),
                   QUARANTINE, "weather")


def cleaning_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw row counts per table and outcome ('kept' or the reject reason).

    Each table is reduced to its distinct rows with their multiplicity in one
    aggregate; the outcomes follow the same ordered rules as the quarantine.
    """
    parts = [
        (LISTINGS, listing_outcome_counts(raw_listings(spark, source_dir))),
        (PROPERTY_SALES, sales_outcome_counts(raw_sales(spark, source_dir), as_of=AS_OF)),
        (WEATHER_SHEET, weather_outcome_counts(raw_weather(spark, source_dir))),
    ]
    out = None
    for table, counts in parts:
        part = counts.select(F.lit(table).alias("table_name"), "outcome", "row_count")
        out = part if out is None else out.unionByName(part)
    return out
