"""Investment metrics as Column expressions.

All are built-in Spark arithmetic, so they stay inside whole-stage codegen.
Divisions use ``try_divide``: a zero divisor gives NULL instead of an error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365
# Occupancy assumed by the borough revenue estimate and by area rental yield.
REVENUE_OCCUPANCY = 0.8
YIELD_OCCUPANCY = 0.7


def annual_revenue(nightly_price: Column, available_days: Column,
                   occupancy: float = REVENUE_OCCUPANCY) -> Column:
    """Nightly price x available days x occupancy, rounded half up to cents.

    The borough revenue estimate earns on the days a listing is available.
    """
    return F.round(nightly_price * available_days * F.lit(occupancy), 2)


def roi(revenue: Column, sale_price: Column) -> Column:
    """Return on investment in percent, rounded half up to 2 decimals."""
    return F.round(F.try_divide(revenue, sale_price) * 100, 2)


def rental_yield(rent: Column, sale_price: Column,
                 occupancy: float = YIELD_OCCUPANCY) -> Column:
    """Gross yield in percent: nightly rent x 365 x occupancy over the sale price."""
    return F.try_divide(rent * DAYS_PER_YEAR * F.lit(occupancy), sale_price) * 100


def price_to_rent(sale_price: Column, rent: Column) -> Column:
    """Sale price over twelve nights of rent (the nightly price is used as given)."""
    return F.try_divide(sale_price, rent * 12)


def occupancy_rate(available_days: Column) -> Column:
    """Share of the year a listing is not available, in percent."""
    return (F.lit(DAYS_PER_YEAR) - available_days) / DAYS_PER_YEAR * 100


def price_difference_pct(value: Column, mean: Column) -> Column:
    """Distance of a price from its area mean, in percent of the mean."""
    return F.try_divide(value - mean, mean) * 100


def investment_score(yield_pct: Column, ratio: Column, occupancy: Column) -> Column:
    """Yield plus inverse price-to-rent plus half the occupancy rate."""
    return yield_pct + F.try_divide(F.lit(100), ratio) + occupancy / 2


def property_score(yield_pct: Column, ratio: Column, occupancy: Column,
                   difference_pct: Column) -> Column:
    """Area investment score, penalised by the sale's distance from the area mean."""
    return investment_score(yield_pct, ratio, occupancy) - F.abs(difference_pct)


def listing_score(yield_pct: Column, occupancy: Column, reviews: Column,
                  difference_pct: Column) -> Column:
    """Area yield and occupancy plus a tenth of the review count, penalised by
    the listing's distance from the area's mean nightly price."""
    return yield_pct + occupancy / 2 + reviews / 10 - F.abs(difference_pct)


# Yield and ROI bands: Low below 3, Moderate [3, 5), Good [5, 7], High above 7.
BAND_LOW, BAND_GOOD, BAND_HIGH = 3, 5, 7


def yield_band(pct: Column) -> Column:
    """Classify a yield or ROI percentage; NULL stays NULL."""
    return (F.when(pct < BAND_LOW, "Low")
            .when(pct < BAND_GOOD, "Moderate")
            .when(pct <= BAND_HIGH, "Good")
            .when(pct > BAND_HIGH, "High"))
