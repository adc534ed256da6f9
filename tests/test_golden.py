"""A hand-checkable case: three listings and four sales in two areas.

Expected values follow from the formulas by hand, e.g. Harlem rent 150 and
availability 150 against a mean sale price of 500000 give a yield of
150 x 365 x 0.7 / 500000 x 100 = 7.665.
"""

from __future__ import annotations

import datetime as dt

import pytest

from estatelake.plans import areas, boroughs, rankings

LISTING_SCHEMA = ("id bigint, name string, neighbourhood_group string, neighbourhood string, room_type string, "
                  "price int, number_of_reviews int, availability_365 int, last_scraped timestamp_ntz")
SALES_SCHEMA = ("address string, borough_name string, neighborhood string, building_class_category string, "
                "sale_price int, sale_date date")

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def listings(spark):
    # Made-up listings for the test.
    rows = [
        (1, "L1", "Manhattan", "Harlem", "Private room", 100, 10, 100, T0),
        (2, "L2", "Manhattan", " harlem", "Private room", 200, 30, 200, T0),
        (3, "L3", "Brooklyn", "Bushwick", "Entire home/apt", 80, 5, 292, T0),
    ]
    return spark.createDataFrame(rows, LISTING_SCHEMA)


@pytest.fixture(scope="module")
def sales(spark):
    # Made-up sales and addresses for the test.
    day = dt.date(2020, 6, 1)
    rows = [
        ("1 A ST", "Manhattan", "HARLEM", "01", 400000, day),
        ("2 B ST", "Manhattan", "HARLEM", "01", 600000, day),
        ("3 C ST", "Brooklyn", "BUSHWICK", "02", 250000, day),
        ("4 D ST", "Queens", "ASTORIA", "02", 300000, day),
    ]
    return spark.createDataFrame(rows, SALES_SCHEMA)


def _by(df, key):
    return {r[key]: r for r in df.collect()}


def test_borough_roi(listings, sales):
    out = _by(boroughs.property_revenue(listings, sales), "borough_name")
    assert set(out) == {"Manhattan", "Brooklyn"}
    assert out["Manhattan"]["estimated_annual_revenue"] == 18000.00
    assert out["Manhattan"]["roi"] == 3.60
    assert out["Brooklyn"]["estimated_annual_revenue"] == 18688.00
    assert out["Brooklyn"]["roi"] == 7.48
    bands = _by(boroughs.borough_roi_bands(boroughs.property_revenue(listings, sales)), "borough_name")
    assert bands["Manhattan"]["roi_band"] == "Moderate"
    assert bands["Brooklyn"]["roi_band"] == "High"


def test_area_metrics(listings, sales):
    opps = areas.investment_opportunities(areas.property_stats(sales), areas.neighborhood_stats(listings))
    out = _by(areas.area_scorecard(opps), "neighborhood")
    assert set(out) == {"HARLEM", "BUSHWICK"}
    h, b = out["HARLEM"], out["BUSHWICK"]
    assert h["rental_yield"] == pytest.approx(7.665)
    assert b["rental_yield"] == pytest.approx(8.176)
    assert h["price_to_rent_ratio"] == pytest.approx(277.7778, abs=1e-4)
    assert b["price_to_rent_ratio"] == pytest.approx(260.4167, abs=1e-4)
    assert h["occupancy_rate"] == pytest.approx(58.9041, abs=1e-4)
    assert b["occupancy_rate"] == pytest.approx(20.0)
    assert h["investment_score"] == pytest.approx(37.4771, abs=1e-4)
    assert b["investment_score"] == pytest.approx(18.56, abs=1e-4)
    assert (h["yield_band"], b["yield_band"]) == ("High", "High")
    assert (h["listing_count"], h["sales_count"]) == (2, 2)


def test_neighbourhood_label_is_smallest_spelling(listings):
    out = _by(areas.neighborhood_stats(listings), "neighbourhood_group")
    assert out["Manhattan"]["neighbourhood"] == " harlem"
    assert out["Manhattan"]["listing_count"] == 2


def test_property_scores_tie_and_share_rank(listings, sales):
    opps = areas.investment_opportunities(areas.property_stats(sales), areas.neighborhood_stats(listings))
    ranked = rankings.ranked_properties(sales, opps).collect()
    harlem = [r for r in ranked if r["neighborhood"] == "HARLEM"]
    assert [r["rank"] for r in harlem] == [1, 1]
    assert all(r["property_score"] == pytest.approx(17.4771, abs=1e-4) for r in harlem)
    bush = [r for r in ranked if r["neighborhood"] == "BUSHWICK"]
    assert bush[0]["property_score"] == pytest.approx(18.56, abs=1e-4)
    top = rankings.top_properties(sales, opps).collect()
    assert [r["address"] for r in top] == ["3 C ST", "1 A ST", "2 B ST"]


def test_listing_scores(listings, sales):
    opps = areas.investment_opportunities(areas.property_stats(sales), areas.neighborhood_stats(listings))
    scores = {r["name"]: r["airbnb_score"] for r in rankings.ranked_listings(listings, opps).collect()}
    assert scores["L1"] == pytest.approx(4.7837, abs=1e-4)
    assert scores["L2"] == pytest.approx(6.7837, abs=1e-4)
    assert scores["L3"] == pytest.approx(18.676, abs=1e-4)
    top = rankings.top_listings(listings, opps).collect()
    assert [r["name"] for r in top] == ["L3", "L2", "L1"]
    assert top[0]["rank"] == 1 and top[1]["rank"] == 1 and top[2]["rank"] == 2


def test_name_in_two_boroughs_shares_one_ranking(spark):
    # Made-up rows: one area name exists in two boroughs.
    listings = spark.createDataFrame([
        (1, "a", "Queens", "Hollow", "Private room", 100, 10, 100, T0),
        (2, "b", "Bronx", "hollow ", "Private room", 100, 10, 100, T0),
    ], LISTING_SCHEMA)
    day = dt.date(2020, 6, 1)
    sales = spark.createDataFrame([
        ("1 Q ST", "Queens", "HOLLOW", "01", 500000, day), ("2 Q ST", "Queens", "HOLLOW", "01", 700000, day),
        ("3 B ST", "Bronx", "HOLLOW", "01", 500000, day), ("4 B ST", "Bronx", "HOLLOW", "01", 520000, day),
    ], SALES_SCHEMA)
    opps = areas.investment_opportunities(areas.property_stats(sales), areas.neighborhood_stats(listings))
    assert opps.count() == 2
    ranked = {r["address"]: r["rank"] for r in rankings.ranked_properties(sales, opps, k=10).collect()}
    assert sorted(ranked.values()) == [1, 1, 3, 3]
    top_two = {r["address"] for r in rankings.ranked_properties(sales, opps, k=2).collect()}
    assert len(top_two) == 2
    per_borough = [r["rank"] for r in rankings.ranked_properties(sales, opps, k=10, within_borough=True).collect()]
    assert sorted(per_borough) == [1, 1, 1, 1]
