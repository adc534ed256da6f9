"""Current state of every listing from a stream of scrapes.

Each micro-batch is cleaned as silver listings, reduced to its latest row per
id, and appended to a change log under its own epoch folder.  The current
state is the log merged on read: per id, the row with the latest scrape
time, a later epoch winning ties (so an arriving row replaces the stored one
when its scrape time is later or equal, and a late, older scrape never
overwrites a newer one).

A batch therefore writes only its own rows, never the whole table, and never
deletes anything.  A batch replayed after a restart appends the same rows to
its epoch again, which the merge ignores (it keeps one row per id), and the
file-source checkpoint makes sure no landed file is skipped or read twice.
:func:`compact_listing_changes` folds the log into the stored
``silver.listing_snapshot`` table whenever readers want it materialised.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from estatelake.plans.cleaning import clean_listings
from estatelake.plans.snapshots import latest_by_scrape, latest_listing_snapshot
from estatelake.sources.schemas import LISTINGS_SCHEMA
from estatelake.sources.tables import SILVER, Lakehouse, publish

SNAPSHOT_TABLE = "listing_snapshot"
EPOCH = "epoch"
MAX_FILES_PER_BATCH = 64


def listings_stream(spark: SparkSession, landing_path: str, file_format: str = "parquet",
                    max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    return (spark.readStream.format(file_format).schema(LISTINGS_SCHEMA)
            .option("maxFilesPerTrigger", max_files).option("recursiveFileLookup", "true")
            .load(landing_path))


def changes_path(lake: Lakehouse) -> str:
    return lake.location(SILVER, "listing_changes")


def write_batch(batch_raw: DataFrame, epoch: int, lake: Lakehouse) -> None:
    """Append one batch's latest cleaned row per id to the change log."""
    latest = latest_listing_snapshot(clean_listings(batch_raw))
    latest.write.mode("append").parquet(f"{changes_path(lake)}/{EPOCH}={epoch}")


def current_listings(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The current state merged from the change log: one row per id."""
    changes = spark.read.parquet(changes_path(lake))
    return latest_by_scrape(changes, EPOCH)


def compact_listing_changes(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Store the merged current state as ``silver.listing_snapshot``."""
    return publish(current_listings(spark, lake), lake, SILVER, SNAPSHOT_TABLE)


def start_listing_latest(spark: SparkSession, landing_path: str, lake: Lakehouse, checkpoint: str,
                         available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Log every landed scrape batch for the current-state merge."""
    writer = (listings_stream(spark, landing_path, file_format).writeStream
              .foreachBatch(lambda batch, epoch: write_batch(batch, epoch, lake))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
