"""Current-state listing jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelake.jobs.inputs import silver_listings
from estatelake.plans import histories
from estatelake.plans.cleaning import clean_listings
from estatelake.plans.snapshots import latest_listing_snapshot as latest
from estatelake.plans.snapshots import review_velocity, upsert_listing_snapshots
from estatelake.sources.tables import SILVER, Lakehouse, publish, read_table, session_lakehouse

SNAPSHOT_TABLE = "listing_snapshot"


def latest_listing_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """The most recently scraped valid row of every listing."""
    return latest(silver_listings(spark, source_dir))


def listing_review_velocity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per area: re-scraped listings and the reviews they gain per 30 days."""
    return review_velocity(silver_listings(spark, source_dir))


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versions of every listing's terms; stored as ``silver.listing_history``."""
    return publish(histories.listing_history(silver_listings(spark, source_dir)), session_lakehouse(spark),
                   SILVER, "listing_history")


def load_listing_snapshot(raw: DataFrame, lake: Lakehouse) -> DataFrame:
    """Store the current state of the cleaned ``raw`` listings as ``silver.listing_snapshot``."""
    return publish(latest(clean_listings(raw)), lake, SILVER, SNAPSHOT_TABLE)


def merge_listing_batch(batch_raw: DataFrame, lake: Lakehouse) -> DataFrame:
    """Clean a newly landed scrape and merge it by id into ``silver.listing_snapshot``.

    The merged table is written as a new version and swapped in, so readers
    see the table before or after the merge, never in between; re-running the
    same batch yields the same table.
    """
    spark = batch_raw.sparkSession
    stored = read_table(spark, SILVER, SNAPSHOT_TABLE)
    merged = upsert_listing_snapshots(stored, clean_listings(batch_raw))
    return publish(merged, lake, SILVER, SNAPSHOT_TABLE, schema_mode="enforce")
