"""Borough-level return on investment.

Means are rounded half up to cents, then revenue is computed from the rounded
means and rounded, then ROI from the rounded values, in that order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.functions import metrics as M


def borough_sale_prices(sales: DataFrame) -> DataFrame:
    """Mean sale price per borough name (Unknown included), rounded to cents."""
    return sales.groupBy("borough_name").agg(F.round(F.avg("sale_price"), 2).alias("avg_property_price"))


def borough_revenue(listings: DataFrame, occupancy: float = M.REVENUE_OCCUPANCY) -> DataFrame:
    """Per borough (``neighbourhood_group`` compared exactly): rounded mean
    availability and nightly price, and the estimated annual revenue."""
    means = (listings.groupBy(F.col("neighbourhood_group").alias("borough_name"))
             .agg(F.round(F.avg("availability_365"), 2).alias("avg_availability_365"),
                  F.round(F.avg("price"), 2).alias("avg_nightly_price")))
    return means.withColumn("estimated_annual_revenue", M.annual_revenue(
        F.col("avg_nightly_price"), F.col("avg_availability_365"), occupancy))


def property_revenue(listings: DataFrame, sales: DataFrame,
                     occupancy: float = M.REVENUE_OCCUPANCY) -> DataFrame:
    """Return on investment per borough present on both sides."""
    return return_on_prices(borough_revenue(listings, occupancy), borough_sale_prices(sales))


def return_on_prices(revenue: DataFrame, prices: DataFrame) -> DataFrame:
    """Return on investment from each borough's revenue and mean sale price."""
    return (revenue.join(prices, "borough_name", "inner")
            .select("borough_name", "avg_property_price", "estimated_annual_revenue",
                    M.roi(F.col("estimated_annual_revenue"), F.col("avg_property_price")).alias("roi")))


def borough_roi_bands(revenue: DataFrame) -> DataFrame:
    """Property revenue rows with the Low/Moderate/Good/High band of their ROI."""
    return revenue.withColumn("roi_band", M.yield_band(F.col("roi")))
