"""Calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Meteorological seasons by calendar month.
SEASON_MONTHS = {
    "Winter": (12, 1, 2),
    "Spring": (3, 4, 5),
    "Summer": (6, 7, 8),
    "Autumn": (9, 10, 11),
}


def season_of_month(month: Column) -> Column:
    """Season name of a month number 1-12; NULL stays NULL."""
    out = None
    for name, months in SEASON_MONTHS.items():
        out = (F.when if out is None else out.when)(month.isin(*months), name)
    return out


def season(day: Column) -> Column:
    """Season name of a date; NULL stays NULL."""
    return season_of_month(F.month(day))
