"""Silver inputs of the jobs, derived lazily from the raw tables.

Each job builds its own lazy plan from the raw files, so Catalyst prunes
every column the job does not need and pushes its filters into the scans.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from estatelake.plans.cleaning import DEFAULT_SKIP_ROWS, clean_listings, clean_property_sales, clean_weather
from estatelake.sources.raw import raw_listings, raw_sales, raw_weather
from estatelake.sources.schemas import SALES_COPY_KEY

# Reporting date of the jobs: year built is validated against its year.  It
# is pinned (rather than today) so a report over the same tables is
# reproducible; the recorded sales end before it.
AS_OF = dt.date(2025, 12, 31)


def silver_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_listings(raw_listings(spark, source_dir))


def silver_sales(spark: SparkSession, source_dir: str, as_of: dt.date | str | None = AS_OF) -> DataFrame:
    return clean_property_sales(raw_sales(spark, source_dir), as_of=as_of, copy_key=SALES_COPY_KEY)


def silver_weather(spark: SparkSession, source_dir: str, skip_rows: int = DEFAULT_SKIP_ROWS) -> DataFrame:
    return clean_weather(raw_weather(spark, source_dir), skip_rows=skip_rows)
