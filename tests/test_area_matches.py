"""Suggested partners against a comparison of all names, on tables with invented misspellings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelake.jobs.inputs import silver_listings, silver_sales
from estatelake.plans.area_matches import suggest_area_matches
from estatelake.plans.areas import neighborhood_stats_keyed, property_stats_keyed, unmatched_areas


def _distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        previous, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(previous[j] + 1, row[-1] + 1, previous[j - 1] + (x != y)))
    return row[-1]


def _all_compared(listings, sales, max_edits):
    nstats, pstats = neighborhood_stats_keyed(listings), property_stats_keyed(sales)
    others = {"sales_only": [(r["_area"], r["neighbourhood_group"], r["listing_count"]) for r in nstats.collect()],
              "listings_only": [(r["_area"], r["borough_name"], r["sales_count"]) for r in pstats.collect()]}
    place, want = lambda b: None if b is None else b.strip(" ").lower(), {}
    for row in unmatched_areas(nstats, pstats).where("area_name is not null").collect():
        mine = place(row.borough)
        found = [(_distance(row.area_name, name), -n, name, borough) for name, borough, n in others[row.side]
                 if name is not None and borough is not None and place(borough) != "unknown"
                 and mine is not None and mine in ("unknown", place(borough))]
        edits, _, name, borough = min((f for f in found if f[0] <= max_edits), default=(None,) * 4)
        want[row.side, row.area_name, row.borough] = (name, borough, edits)
    return want


def _check(listings, sales, max_edits=2):
    rows = suggest_area_matches(listings, sales, max_edits).collect()
    got, want = {tuple(r)[:3]: tuple(r)[3:] for r in rows}, _all_compared(listings, sales, max_edits)
    assert len(rows) == len(got) and got == want
    return got


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_misspelt_areas_find_their_partner(spark, data_dir, folder):
    listings, sales = silver_listings(spark, f"{data_dir}/{folder}"), silver_sales(spark, f"{data_dir}/{folder}")
    name = F.upper(F.trim("neighbourhood"))
    dropped = F.when(F.length(name) % 2 == 0, F.expr("substring(neighbourhood, 2)")).otherwise(F.col("neighbourhood"))
    got = _check(listings.withColumn("neighbourhood", dropped), sales)
    assert any(edits == 1 for _, _, edits in got.values())


@pytest.mark.parametrize("max_edits", [0, 1, 3])
def test_short_names_ties_and_unknown_boroughs(spark, max_edits):
    listings = spark.createDataFrame(
        [(n, b, 100, 1, 50) for n, b in [("", "Bronx"), ("a", "Bronx"), ("Éden", "Bronx"), ("Ab", " bronx "), ("Ab", "Queens"),
                                         ("Abcd", "Queens"), ("Abce", "Queens"), ("x" * 3000, "Queens"), (None, "Queens"), ("Abc", None)]],
        "neighbourhood string, neighbourhood_group string, price int, number_of_reviews int, availability_365 int")
    sales = spark.createDataFrame(
        [(n, b, 90000) for n, b in [("B", "Bronx"), ("EDEN", "Bronx"), ("ABCF", "Unknown"), ("ABC", "Queens"), ("BACD", "Queens"),
                                    ("X" * 2999, "Queens"), (None, "Bronx"), ("AB", "Unknown")]],
        "neighborhood string, borough_name string, sale_price int")
    _check(listings, sales, max_edits)
    assert suggest_area_matches(listings.limit(0), sales.limit(0)).count() == 0
