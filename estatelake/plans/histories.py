"""Changes over time: growth of rental supply, terms of a listing, resales.

Each plan first reduces its rows to one per key and time in an aggregate that
Spark combines map-side; the windows then see scrape times, months or sale
days, not raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.functions.areas import area_name

TERMS = ("price", "minimum_nights", "availability_365")


def area_supply_growth(listings: DataFrame) -> DataFrame:
    """Per area and month: listings first scraped then, all so far, and the growth in
    percent (NULL in an area's first month).  Rows without a scrape time are left out."""
    area = ["area_name", "neighbourhood_group"]
    first = (listings.where("last_scraped is not null")
             .groupBy(area_name(F.col("neighbourhood")).alias("area_name"), "neighbourhood_group", "id")
             .agg(F.min("last_scraped").alias("first_scraped")))
    months = (first.groupBy(*area, F.trunc("first_scraped", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("new_listings")))
    so_far = Window.partitionBy(*area).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    before = F.col("total_listings") - F.col("new_listings")
    return (months.withColumn("total_listings", F.sum("new_listings").over(so_far))
            .withColumn("growth_pct", F.when(before > 0, F.col("new_listings") / before * 100)))


def listing_history(listings: DataFrame) -> DataFrame:
    """Per listing, the versions of its terms with the time each was valid.

    A version is a run of successive scrapes with equal terms.  Of rows with the same
    id and scrape time the one with the largest terms counts; rows without a scrape
    time are left out.
    """
    scrapes = (listings.where("last_scraped is not null").groupBy("id", "last_scraped")
               .agg(F.max(F.struct(*TERMS)).alias("terms")))
    in_time = Window.partitionBy("id").orderBy("last_scraped")
    starts = (scrapes.withColumn("before", F.lag("terms").over(in_time))
              .where(~F.col("before").eqNullSafe(F.col("terms"))))
    following = F.lead("last_scraped").over(in_time)
    return starts.select("id", F.row_number().over(in_time).alias("version"), *[f"terms.{c}" for c in TERMS],
                         F.col("last_scraped").alias("valid_from"), following.alias("valid_to"),
                         following.isNull().alias("is_current"))


def resale_gains(sales: DataFrame) -> DataFrame:
    """Per resale of a property (borough and address), its price against that of the
    sale before: the gain in percent, and per year if it was held for a year or more.
    Sales on one day are one sale at the highest price."""
    address = area_name(F.col("address"))
    days = (sales.where(F.col("sale_date").isNotNull() & (address != ""))
            .groupBy("borough_name", address.alias("address"), F.col("sale_date").alias("sold_date"))
            .agg(F.max("sale_price").alias("sold_price")))
    in_time = Window.partitionBy("borough_name", "address").orderBy("sold_date")
    ratio = F.col("sold_price") / F.col("bought_price")
    return (days.withColumn("bought_date", F.lag("sold_date").over(in_time))
            .withColumn("bought_price", F.lag("sold_price").over(in_time))
            .where("bought_date is not null").withColumn("days_held", F.datediff("sold_date", "bought_date"))
            .select("borough_name", "address", "bought_date", "sold_date", "days_held", "bought_price", "sold_price",
                    ((ratio - 1) * 100).alias("gain_pct"),
                    F.when(F.col("days_held") >= 365, (F.pow(ratio, 365 / F.col("days_held")) - 1) * 100)
                    .alias("yearly_gain_pct")))
