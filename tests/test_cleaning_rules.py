"""Boundary cases of every cleaning rule, one field changed at a time."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelake.plans.cleaning import (clean_listings, clean_property_sales, clean_weather, rejected,
                                       tag_listings, tag_sales, tag_weather)
from estatelake.sources.schemas import LISTINGS_SCHEMA, PROPERTY_SALES_SCHEMA, WEATHER_SHEET_SCHEMA

AS_OF = "2025-12-31"
T0 = dt.datetime(2024, 1, 1)


def listing(i, **changes):
    # A made-up valid listing; each case changes one field.
    row = dict(id=i, name=f"n{i}", host_id=1, host_name="h", neighbourhood_group="Queens",
               neighbourhood="Astoria", latitude=40.7, longitude=-73.9, room_type="Private room",
               price="100", minimum_nights=2, number_of_reviews=5, last_review=None,
               reviews_per_month=1.5, availability_365=200, last_scraped=T0)
    row.update(changes)
    return tuple(row[f.name] for f in LISTINGS_SCHEMA.fields)


def sale(i, **changes):
    # A made-up valid sale with an invented address; each case changes one field.
    row = dict(_c0=i, borough=4, neighborhood="astoria ", building_class_category="01", tax_class_at_present="1",
               block=1, lot=1, building_class_at_present="A1", address=f"{i} MAIN ST", apartment_number=" ",
               zip_code=11100, residential_units=1, commercial_units=0, total_units=1,
               land_square_feet="1000", gross_square_feet="1500", year_built=1950,
               tax_class_at_time_of_sale=1, building_class_at_time_of_sale="A1", sale_price="500000",
               sale_date="2017-07-19 00:00:00")
    row.update(changes)
    return tuple(row[f.name] for f in PROPERTY_SALES_SCHEMA.fields)


LISTING_CASES = [
    ({"price": "21"}, 21), ({"price": "21.9"}, 21), ({"price": " 57.0 "}, 57),
    ({"price": "20"}, None), ({"price": "20.9"}, None), ({"price": "abc"}, None), ({"price": None}, None),
    ({"price": "$1,200"}, None), ({"price": ""}, None),
    ({"minimum_nights": 1}, 100), ({"minimum_nights": 0}, None), ({"minimum_nights": None}, None),
    ({"number_of_reviews": 1}, 100), ({"number_of_reviews": 0}, None),
    ({"availability_365": 31}, 100), ({"availability_365": 365}, 100),
    ({"availability_365": 30}, None), ({"availability_365": 366}, None), ({"availability_365": None}, None),
    ({"reviews_per_month": 0.21}, 100), ({"reviews_per_month": None}, 100),
    ({"neighbourhood_group": None}, None),
]


@pytest.fixture(scope="module")
def listing_results(spark):
    """Every listing case in one frame (id = case number), cleaned and tagged once."""
    df = spark.createDataFrame([listing(i, **c) for i, (c, _) in enumerate(LISTING_CASES)], LISTINGS_SCHEMA)
    prices = {r["id"]: r["price"] for r in clean_listings(df).collect()}
    reasons = {r["id"]: r["reject_reason"] for r in tag_listings(df).collect()}
    return prices, reasons


@pytest.mark.parametrize("case", range(len(LISTING_CASES)))
def test_listing_rule(listing_results, case):
    prices, reasons = listing_results
    expected = LISTING_CASES[case][1]
    assert prices.get(case) == expected
    assert (reasons[case] is None) == (expected is not None)


def test_listing_conversions(spark):
    df = spark.createDataFrame([listing(1, reviews_per_month=0.21, minimum_nights=3_000_000_000)], LISTINGS_SCHEMA)
    tagged = tag_listings(df).collect()[0]
    assert tagged["reject_reason"] == "minimum_nights"
    ok = clean_listings(spark.createDataFrame([listing(1, reviews_per_month=2.9)], LISTINGS_SCHEMA)).collect()[0]
    assert ok["reviews_per_month"] == 2
    assert dict(clean_listings(spark.createDataFrame([listing(1)], LISTINGS_SCHEMA)).dtypes)["latitude"] == "float"


def test_listing_copies_and_converted_equals(spark):
    rows = [listing(1), listing(1), listing(1), listing(2, price="57"), listing(2, price="57.0")]
    df = spark.createDataFrame(rows, LISTINGS_SCHEMA)
    assert clean_listings(df).count() == 3
    reasons = [r["reject_reason"] for r in rejected(tag_listings(df)).collect()]
    assert sorted(reasons) == ["duplicate", "duplicate"]


SALES_CASES = [
    ({"sale_price": "10001"}, True), ({"sale_price": "10000"}, False), ({"sale_price": " -  "}, False),
    ({"sale_price": "2210000000"}, False), ({"sale_price": None}, False),
    ({"land_square_feet": "1"}, True), ({"land_square_feet": "0"}, False), ({"land_square_feet": " -  "}, False),
    ({"gross_square_feet": "1"}, True), ({"gross_square_feet": "0"}, False),
    ({"year_built": 1800}, True), ({"year_built": 2025}, True), ({"year_built": 1799}, False),
    ({"year_built": 2026}, False), ({"year_built": None}, False),
    ({"borough": 9}, True), ({"borough": None}, False),
]


@pytest.fixture(scope="module")
def sales_results(spark):
    df = spark.createDataFrame([sale(i, address=str(i), **c) for i, (c, _) in enumerate(SALES_CASES)],
                               PROPERTY_SALES_SCHEMA)
    kept = {r["address"] for r in clean_property_sales(df, as_of=AS_OF).collect()}
    reasons = {r["_c0"]: r["reject_reason"] for r in tag_sales(df, as_of=AS_OF).collect()}
    return kept, reasons


@pytest.mark.parametrize("case", range(len(SALES_CASES)))
def test_sales_rule(sales_results, case):
    kept, reasons = sales_results
    expected = SALES_CASES[case][1]
    assert (str(case) in kept) == expected
    assert (reasons[case] is None) == expected


def test_sales_derived_columns(spark):
    rows = [sale(1), sale(2, borough=9, sale_date="7/19/2017"), sale(3, borough=3, sale_date="2017-07-20"),
            sale(4, sale_date=""), sale(5, sale_date=None)]
    out = {r["address"]: r for r in clean_property_sales(
        spark.createDataFrame(rows, PROPERTY_SALES_SCHEMA), as_of=AS_OF).collect()}
    assert out["1 MAIN ST"]["borough_name"] == "Queens"
    assert out["1 MAIN ST"]["sale_date"] == dt.date(2017, 7, 19)
    assert out["1 MAIN ST"]["neighborhood"] == "ASTORIA "
    assert out["2 MAIN ST"]["borough_name"] == "Unknown" and out["2 MAIN ST"]["sale_date"] is None
    assert out["3 MAIN ST"]["borough_name"] == "Brooklyn" and out["3 MAIN ST"]["sale_date"] == dt.date(2017, 7, 20)
    assert out["4 MAIN ST"]["sale_date"] is None and out["5 MAIN ST"]["sale_date"] is None
    assert "_c0" not in clean_property_sales(spark.createDataFrame(rows, PROPERTY_SALES_SCHEMA)).columns


def test_sales_copies_differing_in_index_both_stay(spark):
    rows = [sale(1), sale(1), sale(2, address="1 MAIN ST")]
    df = spark.createDataFrame(rows, PROPERTY_SALES_SCHEMA)
    assert clean_property_sales(df, as_of=AS_OF).count() == 2
    assert clean_property_sales(df, as_of=AS_OF, copy_key=["_c0"]).count() == 2


def weather_rows(days, metadata=9):
    rows = [(f"label{i}", "x", "y", "z") for i in range(metadata)]
    rows += [(f"2017-01-{d:02d}T00:00:00", "10.5", "2.5", "6.0") for d in range(1, days + 1)]
    return rows


def test_weather_skip_rows(spark):
    df = spark.createDataFrame(weather_rows(12), WEATHER_SHEET_SCHEMA)
    assert clean_weather(df).count() == 3
    assert clean_weather(df, skip_rows=0).count() == 12
    skipped = [r for r in tag_weather(df).collect() if r["reject_reason"] == "skipped"]
    assert len(skipped) == 9 and all(r["location"].startswith("2017") for r in skipped)


WEATHER_CASES = [
    (("0.1", "-19.9", "-5"), True), (("1.1", "1.1", "1.1"), True), ((" 12 ", "3", "5"), True),
    (("0", "-5", "-2"), False), (("50", "10", "20"), False), (("5", "-20", "0"), False),
    (("10", "5", "11"), False), (("n/a", "1", "2"), False), (("10", "−5", "2"), False),
    (("10", "1", ""), False), (("10", None, "2"), False), (("5", "10", "7"), False),
]


@pytest.fixture(scope="module")
def weather_results(spark):
    """Each case on its own day of 2017, cleaned once without skipping rows."""
    rows = [(f"2017-01-{i + 1:02d}T00:00:00",) + temps for i, (temps, _) in enumerate(WEATHER_CASES)]
    out = clean_weather(spark.createDataFrame(rows, WEATHER_SHEET_SCHEMA), skip_rows=0).collect()
    return {r["date"].day - 1: r for r in out}


@pytest.mark.parametrize("case", range(len(WEATHER_CASES)))
def test_weather_rule(weather_results, case):
    kept = WEATHER_CASES[case][1]
    assert (case in weather_results) == kept
    if kept:
        assert weather_results[case]["season"] == "Winter"


def test_weather_bad_dates(spark):
    bad = ["2017-01-02 00:00:00", "lat", None, "2017-02-30T00:00:00"]
    df = spark.createDataFrame([(loc, "10", "1", "5") for loc in bad], WEATHER_SHEET_SCHEMA)
    assert clean_weather(df, skip_rows=0).count() == 0
    assert [r["reject_reason"] for r in tag_weather(df, skip_rows=0).collect()] == ["bad_date"] * 4


def test_weather_types(spark):
    df = spark.createDataFrame([("2017-07-02T00:00:00", "30.5", "20.25", "25.1")], WEATHER_SHEET_SCHEMA)
    out = clean_weather(df, skip_rows=0)
    assert dict(out.dtypes) == {"date": "date", "maximum_temperature": "float", "minimum_temperature": "float",
                                "mean_temperature": "double", "season": "string"}
    assert out.first()["mean_temperature"] == 25.1


def test_clean_keeps_ansi_setting(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([sale(1, sale_price="abc", land_square_feet=" -  ")], PROPERTY_SALES_SCHEMA)
    assert clean_property_sales(df).count() == 0
    assert tag_sales(df).select(F.col("reject_reason")).first()[0] == "sale_price"
