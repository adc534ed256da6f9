"""Silver cleaning of the three raw inputs, and the reasons rows are rejected.

Each cleaner applies the same ordered steps: drop exact copies, drop rows
missing a required value, convert types leniently, then keep rows passing
every validity rule (a NULL fails).  Copies are compared on raw values, so two
distinct raw rows that convert to equal values both stay.

The rules look at one row at a time and copies are identical, so the plans
filter first and remove copies afterwards: the same rows, but rejected rows
never reach the copy-removal shuffle.

The same ordered rules label every discarded raw row with the first reason
that removed it (:func:`tag_listings`, :func:`tag_sales`, :func:`tag_weather`),
so kept rows plus rejected rows always account for the whole input.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.areas import borough_name
from estatelake.functions.calendar import season
from estatelake.functions.parsing import iso_day, number_from_text, sale_date, to_float, to_int
from estatelake.operators.columns import lowercase_columns
from estatelake.operators.copies import (drop_copies, leading_rows, mark_surviving_copy, match_rows,
                                         skip_leading)

REASON = "reject_reason"
DUPLICATE = "duplicate"
MISSING_REQUIRED = "missing_required"
SKIPPED = "skipped"
BAD_DATE = "bad_date"
TEMPERATURE = "temperature"

Checks = list[tuple[str, Column]]


def _passes(pred: Column) -> Column:
    return F.coalesce(pred, F.lit(False))


def _all_pass(checks: Checks) -> Column:
    out = F.lit(True)
    for _, pred in checks:
        out = out & _passes(pred)
    return out


def _required_present(names: Sequence[str]) -> Column:
    out = F.lit(True)
    for n in names:
        out = out & F.col(n).isNotNull()
    return out


# --------------------------------------------------------------------------
# Listings
# --------------------------------------------------------------------------

LISTING_REQUIRED = ("price", "neighbourhood_group", "availability_365")
LISTING_INT_COLUMNS = ("price", "minimum_nights", "number_of_reviews",
                       "availability_365", "reviews_per_month")
LISTING_FLOAT_COLUMNS = ("latitude", "longitude")


@dataclass(frozen=True)
class ListingRules:
    """Validity bounds for listings: price > min_price, minimum nights >=
    min_nights, reviews > min_reviews, min_availability < availability <=
    max_availability."""

    min_price: int = 20
    min_nights: int = 1
    min_reviews: int = 0
    min_availability: int = 30
    max_availability: int = 365


def listing_conversions(df: DataFrame) -> dict[str, Column]:
    """Typed values of a (lower-case named) raw listings frame."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = {c: to_int(F.col(c), types[c]) for c in LISTING_INT_COLUMNS if c in types}
    out.update({c: to_float(F.col(c), types[c]) for c in LISTING_FLOAT_COLUMNS if c in types})
    return out


def listing_checks(v: Callable[[str], Column], rules: ListingRules = ListingRules()) -> Checks:
    """Ordered (reason, passes) rules over converted listing values."""
    return [
        ("price", v("price") > rules.min_price),
        ("minimum_nights", v("minimum_nights") >= rules.min_nights),
        ("number_of_reviews", v("number_of_reviews") > rules.min_reviews),
        ("availability", (v("availability_365") > rules.min_availability)
         & (v("availability_365") <= rules.max_availability)),
    ]


def clean_listings(raw: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """Silver listings: copies dropped, types converted, invalid listings removed.

    Every scrape of a listing id stays; columns keep their raw order and names
    (lower-cased), and text keeps its case and spaces.
    """
    df = lowercase_columns(raw)
    conv = listing_conversions(df)
    df = df.filter(_required_present(LISTING_REQUIRED) & _all_pass(listing_checks(lambda c: conv[c], rules)))
    return drop_copies(df).withColumns(conv)


def tag_listings(raw: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """Raw listings with ``reject_reason``: the first cleaning step that drops
    the row, or NULL when :func:`clean_listings` keeps it."""
    df = mark_surviving_copy(lowercase_columns(raw))
    conv = listing_conversions(df)
    checks = listing_checks(lambda c: conv[c], rules)
    reason = (F.when(~F.col("_survivor"), F.lit(DUPLICATE))
              .when(~_required_present(LISTING_REQUIRED), F.lit(MISSING_REQUIRED)))
    for name, pred in checks:
        reason = reason.when(~_passes(pred), F.lit(name))
    return df.withColumn(REASON, reason).drop("_survivor")


# --------------------------------------------------------------------------
# Property sales
# --------------------------------------------------------------------------

SALES_REQUIRED = ("borough", "sale_price")
SALES_INT_COLUMNS = ("sale_price", "land_square_feet", "gross_square_feet", "year_built")


@dataclass(frozen=True)
class SalesRules:
    """Validity bounds for sales: price > min_price, both areas > 0 and
    min_year_built <= year built <= the year of ``as_of``."""

    min_price: int = 10000
    min_year_built: int = 1800


def _as_of_year(as_of: dt.date | str | None) -> Column:
    if as_of is None:
        return F.year(F.current_date())
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of.year)


def sales_conversions(df: DataFrame) -> dict[str, Column]:
    """Typed values of a (lower-case named) raw sales frame."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c: to_int(F.col(c), types[c]) for c in SALES_INT_COLUMNS if c in types}


def sales_checks(v: Callable[[str], Column], as_of: dt.date | str | None = None,
                 rules: SalesRules = SalesRules()) -> Checks:
    """Ordered (reason, passes) rules over converted sale values."""
    return [
        ("sale_price", v("sale_price") > rules.min_price),
        ("gross_square_feet", v("gross_square_feet") > 0),
        ("land_square_feet", v("land_square_feet") > 0),
        ("year_built", (v("year_built") >= rules.min_year_built)
         & (v("year_built") <= _as_of_year(as_of))),
    ]


def clean_property_sales(raw: DataFrame, as_of: dt.date | str | None = None,
                         rules: SalesRules = SalesRules(),
                         copy_key: Sequence[str] | None = None) -> DataFrame:
    """Silver property sales.

    Drops exact copies (``_c0`` included, so re-indexed copies both stay),
    rows without borough or price, and rows failing the price, area and
    year-built rules (year bound: the year of ``as_of``, default today).  Adds
    ``borough_name``, parses ``sale_date`` ('yyyy-MM-dd' with an optional time;
    other text gives NULL and the row stays), upper-cases ``neighborhood`` and
    drops the ``_c0`` index.

    ``copy_key`` names columns whose equality already implies a copy at the
    source; deduplicating on it gives the same rows with a narrower shuffle.
    """
    df = lowercase_columns(raw)
    conv = sales_conversions(df)
    df = df.filter(_required_present(SALES_REQUIRED) & _all_pass(sales_checks(lambda c: conv[c], as_of, rules)))
    # With a copy key, copies are identical whole rows, so converting first is
    # equivalent and keeps the dedup's carried values fixed-width where possible.
    df = drop_copies(df.withColumns(conv), copy_key) if copy_key else drop_copies(df).withColumns(conv)
    types = {f.name: f.dataType for f in df.schema.fields}
    df = df.withColumns({
        "sale_date": sale_date(F.col("sale_date"), types["sale_date"]),
        "neighborhood": F.upper(F.col("neighborhood")),
        "borough_name": borough_name(F.col("borough")),
    })
    return df.drop("_c0")


def tag_sales(raw: DataFrame, as_of: dt.date | str | None = None,
              rules: SalesRules = SalesRules(),
              copy_key: Sequence[str] | None = None) -> DataFrame:
    """Raw sales with ``reject_reason`` (NULL when cleaning keeps the row)."""
    df = mark_surviving_copy(lowercase_columns(raw), copy_key)
    conv = sales_conversions(df)
    checks = sales_checks(lambda c: conv[c], as_of, rules)
    reason = (F.when(~F.col("_survivor"), F.lit(DUPLICATE))
              .when(~_required_present(SALES_REQUIRED), F.lit(MISSING_REQUIRED)))
    for name, pred in checks:
        reason = reason.when(~_passes(pred), F.lit(name))
    return df.withColumn(REASON, reason).drop("_survivor")


# --------------------------------------------------------------------------
# Weather
# --------------------------------------------------------------------------

WEATHER_RENAMES = {
    "location": "date",
    "new_york1": "maximum_temperature",
    "new_york2": "minimum_temperature",
    "new_york3": "mean_temperature",
}
DEFAULT_SKIP_ROWS = 9


@dataclass(frozen=True)
class WeatherRules:
    """Open temperature bounds in degrees Celsius, compared as 32-bit floats."""

    max_low: float = 0
    max_high: float = 50
    min_low: float = -20
    min_high: float = 50
    mean_low: float = -20
    mean_high: float = 50


def weather_checks(rules: WeatherRules = WeatherRules()) -> Checks:
    """Temperature rules over the raw text columns: each must read as a number,
    lie inside its open bounds, and min <= mean <= max."""
    bounds = {"new_york1": (rules.max_low, rules.max_high), "new_york2": (rules.min_low, rules.min_high),
              "new_york3": (rules.mean_low, rules.mean_high)}
    value = {c: number_from_text(F.col(c), "float") for c in bounds}
    inside = [(value[c] > low) & (value[c] < high) for c, (low, high) in bounds.items()]
    ok = reduce(and_, inside) & value["new_york3"].between(value["new_york2"], value["new_york1"])
    return [(TEMPERATURE, ok)]


def clean_weather(raw: DataFrame, skip_rows: int = DEFAULT_SKIP_ROWS,
                  rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Silver daily weather from the workbook's first-sheet rows.

    Drops exact copies, then the first ``skip_rows`` rows by location (NULLs
    first).  Sorting the text puts NULL and ISO days before the letter-led
    metadata labels, so with the default the earliest days go too; the date
    check is what removes the metadata, and ``skip_rows=0`` loses no day.
    Dates must match yyyy-MM-dd'T'HH:mm:ss.  Maximum and minimum are stored as
    float, the mean as double, and a ``season`` is added.  Further columns of the
    sheet are kept as they are, after the season.
    """
    df = drop_copies(lowercase_columns(raw))
    df = skip_leading(df, "location", skip_rows)
    df = df.filter(iso_day(F.col("location")).isNotNull() & _all_pass(weather_checks(rules)))
    others = [c for c in df.columns if c not in ("location", "new_york1", "new_york2", "new_york3")]
    out = df.select(
        *others,
        iso_day(F.col("location")).alias("date"),
        number_from_text(F.col("new_york1"), "float").alias("maximum_temperature"),
        number_from_text(F.col("new_york2"), "float").alias("minimum_temperature"),
        number_from_text(F.col("new_york3"), "double").alias("mean_temperature"),
    )
    return out.select("date", "maximum_temperature", "minimum_temperature", "mean_temperature",
                      season(F.col("date")).alias("season"), *others)


def tag_weather(raw: DataFrame, skip_rows: int = DEFAULT_SKIP_ROWS,
                rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Raw weather rows with ``reject_reason`` (NULL when cleaning keeps the row)."""
    df = mark_surviving_copy(lowercase_columns(raw))
    cols = [c for c in df.columns if c != "_survivor"]
    survivors = df.filter("_survivor").select(*cols)
    df = match_rows(df, leading_rows(survivors, "location", skip_rows), "_skipped")
    reason = (F.when(~F.col("_survivor"), F.lit(DUPLICATE))
              .when(F.col("_skipped"), F.lit(SKIPPED))
              .when(iso_day(F.col("location")).isNull(), F.lit(BAD_DATE)))
    for name, pred in weather_checks(rules):
        reason = reason.when(~_passes(pred), F.lit(name))
    return df.withColumn(REASON, reason).drop("_survivor", "_skipped")


def rejected(tagged: DataFrame) -> DataFrame:
    """The rejected rows of a tagged frame."""
    return tagged.filter(F.col(REASON).isNotNull())


# --------------------------------------------------------------------------
# Outcome counts
# --------------------------------------------------------------------------

KEPT = "kept"
_COPIES = "_copies"


def _count_outcomes(distinct: DataFrame, reason: Column) -> DataFrame:
    """(outcome, row_count) from distinct rows carrying their multiplicity:
    each distinct row counts once under its reason (or kept) and its extra
    copies count as duplicates."""
    outcome = F.coalesce(reason, F.lit(KEPT))
    both = F.explode(F.array(
        F.struct(outcome.alias("outcome"), F.lit(1).cast("bigint").alias("n")),
        F.struct(F.lit(DUPLICATE).alias("outcome"), (F.col(_COPIES) - 1).alias("n"))))
    return (distinct.select(both.alias("_o")).groupBy(F.col("_o.outcome").alias("outcome"))
            .agg(F.sum("_o.n").alias("row_count")).filter(F.col("row_count") > 0))


def _with_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES))


def listing_outcome_counts(raw: DataFrame, rules: ListingRules = ListingRules()) -> DataFrame:
    """Raw listing rows per cleaning outcome, in one aggregate over distinct rows."""
    d = _with_copies(lowercase_columns(raw))
    conv = listing_conversions(d)
    reason = F.when(~_required_present(LISTING_REQUIRED), F.lit(MISSING_REQUIRED))
    for name, pred in listing_checks(lambda c: conv[c], rules):
        reason = reason.when(~_passes(pred), F.lit(name))
    return _count_outcomes(d, reason)


def sales_outcome_counts(raw: DataFrame, as_of: dt.date | str | None = None,
                         rules: SalesRules = SalesRules()) -> DataFrame:
    """Raw sale rows per cleaning outcome, in one aggregate over distinct rows."""
    d = _with_copies(lowercase_columns(raw))
    conv = sales_conversions(d)
    reason = F.when(~_required_present(SALES_REQUIRED), F.lit(MISSING_REQUIRED))
    for name, pred in sales_checks(lambda c: conv[c], as_of, rules):
        reason = reason.when(~_passes(pred), F.lit(name))
    return _count_outcomes(d, reason)


def weather_outcome_counts(raw: DataFrame, skip_rows: int = DEFAULT_SKIP_ROWS,
                           rules: WeatherRules = WeatherRules()) -> DataFrame:
    """Raw weather rows per cleaning outcome, in one aggregate over distinct rows."""
    d = _with_copies(lowercase_columns(raw))
    cols = [c for c in d.columns if c != _COPIES]
    d = match_rows(d, leading_rows(d.select(*cols), "location", skip_rows), "_skipped")
    reason = (F.when(F.col("_skipped"), F.lit(SKIPPED))
              .when(iso_day(F.col("location")).isNull(), F.lit(BAD_DATE)))
    for name, pred in weather_checks(rules):
        reason = reason.when(~_passes(pred), F.lit(name))
    return _count_outcomes(d, reason)
