"""Borough decoding and the normalised area key shared by listings and sales.

Listing areas come in mixed case with stray spaces while sales areas are
upper case, so the two sides are matched on the trimmed, upper-cased name plus
the borough name.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Borough codes of the property sales records and their names.
BOROUGH_NAMES = {
    1: "Manhattan",
    2: "Bronx",
    3: "Brooklyn",
    4: "Queens",
    5: "Staten Island",
}
UNKNOWN_BOROUGH = "Unknown"


def borough_name(code: Column) -> Column:
    """Decode a borough code; any other value, NULL included, is 'Unknown'."""
    out = None
    for number, name in BOROUGH_NAMES.items():
        out = (F.when if out is None else out.when)(code == number, name)
    return out.otherwise(UNKNOWN_BOROUGH)


def area_name(name: Column) -> Column:
    """Normalised area name: leading and trailing spaces removed, upper-cased."""
    return F.upper(F.trim(name))
