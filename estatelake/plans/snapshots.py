"""Current state of each listing from repeated scrapes.

The latest row per id is chosen with ``max_by`` over a (scraped-time present,
scraped time, source priority) ordering: an aggregate Spark combines
map-side, so even an id scraped across a third of the table sends one partial
row per task.  No window over a hot id is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = "id"
SCRAPED = "last_scraped"


def latest_by_scrape(df: DataFrame, *prefer: str) -> DataFrame:
    """One row per id: the latest scrape time, then the largest ``prefer``
    columns (dropped from the result) on ties."""
    cols = [c for c in df.columns if c not in prefer]
    order = F.struct(F.col(SCRAPED).isNotNull(), F.col(SCRAPED), *[F.col(p) for p in prefer])
    return (df.groupBy(KEY).agg(F.max_by(F.struct(*cols), order).alias("_latest"))
            .select(*[F.col(f"_latest.{c}").alias(c) for c in cols]))


def latest_listing_snapshot(listings: DataFrame) -> DataFrame:
    """One row per listing id: its most recently scraped row (a NULL scrape
    time loses to any value; among rows tied on the latest time one is kept)."""
    return latest_by_scrape(listings)


def upsert_listing_snapshots(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge cleaned ``batch`` rows into the current-state table ``stored`` by id.

    A batch row replaces the stored row when its scrape time is later or
    equal; new ids are inserted; ids absent from the batch keep their row.
    Merging the same batch again changes nothing.
    """
    cols = stored.columns
    tagged = (stored.select(*cols).withColumn("_from_batch", F.lit(0))
              .unionByName(batch.select(*cols).withColumn("_from_batch", F.lit(1))))
    return latest_by_scrape(tagged, "_from_batch")


def review_velocity(listings: DataFrame) -> DataFrame:
    """Per rental area: listings scraped at two or more distinct times, and the
    mean number of reviews they gained per 30 days between their first and
    last scrape, a demand signal that separates active from stale supply.

    Each id is reduced with partial aggregates (first and last scrape by
    ``min_by``/``max_by`` over (scrape time, reviews), so ties are resolved the
    same way everywhere); the area is that of the last scrape.
    """
    order = F.struct(F.col(SCRAPED), F.col("number_of_reviews"))
    per_id = (listings.filter(F.col(SCRAPED).isNotNull() & F.col("neighbourhood").isNotNull())
              .groupBy(KEY)
              .agg(F.min(SCRAPED).alias("_first"), F.max(SCRAPED).alias("_last"),
                   F.min_by("number_of_reviews", order).alias("_first_reviews"),
                   F.max_by("number_of_reviews", order).alias("_last_reviews"),
                   F.max_by(F.upper(F.trim(F.col("neighbourhood"))), order).alias("area_name"),
                   F.max_by("neighbourhood_group", order).alias("neighbourhood_group"))
              .filter(F.col("_last") > F.col("_first")))
    # Difference of the zone-less scrape times, independent of the session time zone.
    days = F.timestamp_diff("MICROSECOND", F.col("_first"), F.col("_last")) / 86_400_000_000
    rate = (F.col("_last_reviews") - F.col("_first_reviews")) / days * 30
    return (per_id.groupBy("area_name", "neighbourhood_group")
            .agg(F.count(F.lit(1)).alias("rescraped_listings"), F.avg(rate).alias("reviews_per_30_days")))
