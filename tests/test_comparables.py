"""Nearest listings against all distances, and the price index against the model written out in full."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest

from estatelake.jobs.inputs import silver_listings, silver_sales
from estatelake.plans.comparables import mix_adjusted_price_index, nearest_comparable_rents

LISTING = "id long, room_type string, price int, latitude float, longitude float, last_scraped timestamp_ntz"


def _all_distances(rows: pd.DataFrame, k: int) -> dict:
    rows = rows[rows["latitude"].between(-90, 90) & rows["longitude"].between(-180, 180)]
    rows = rows.sort_values(["last_scraped", "price", "latitude", "longitude", "room_type"], ascending=[False, True, True, True, True])
    rows = rows.drop_duplicates("id").reset_index(drop=True)
    lat, lon = np.radians(rows["latitude"].astype(float)).to_numpy(), np.radians(rows["longitude"].astype(float)).to_numpy()
    ids, prices, rooms, out = rows["id"].to_numpy(), rows["price"].to_numpy(), rows["room_type"].to_numpy(), {}
    for i in range(len(rows)):
        h = np.sin((lat - lat[i]) / 2) ** 2 + np.cos(lat) * math.cos(lat[i]) * np.sin((lon - lon[i]) / 2) ** 2
        metres = np.round(2 * 6_371_000 * np.arcsin(np.minimum(1, np.sqrt(h))))
        others = np.flatnonzero((rooms == rooms[i]) & (ids != ids[i]))
        best = others[np.lexsort((ids[others], metres[others]))][:k]
        mean = prices[best].mean() if len(best) else None
        out[int(ids[i])] = (rooms[i], int(prices[i]), len(best), int(metres[best].max()) if len(best) else None, mean,
                            (prices[i] - mean) / mean * 100 if len(best) else None)
    return out


def _check(listings, k=10):
    want = _all_distances(listings.toPandas(), k)
    rows = nearest_comparable_rents(listings, k).collect()
    got = {r.id: tuple(r)[1:] for r in rows}
    assert len(rows) == len(got) == len(want)
    for id_, values in want.items():
        same = [a == b or None not in (a, b) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) for a, b in zip(got[id_][1:], values[1:])]
        assert got[id_][0] == values[0] and all(same), id_


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_nearest_listings_of_the_tables(spark, data_dir, folder):
    _check(silver_listings(spark, f"{data_dir}/{folder}"))


def test_nearest_listings_anywhere_on_earth(spark):
    rng = np.random.default_rng(1)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(rng.uniform(89.9, 90), rng.uniform(-180, 180)) for _ in range(30)]  # around a pole
    places += [(rng.normal(0, 0.01), rng.choice([-179.999, 179.999])) for _ in range(30)]  # on both sides of the date line
    places += [(40.7 + rng.normal(0, 0.002), -74 + rng.normal(0, 0.002)) for _ in range(200)] + [(40.7, -74.0)] * 40
    places += [(95.0, 0.0), (float("nan"), 0.0), (None, 1.0)]
    when = dt.datetime(2024, 1, 1)
    rows = [(i, "home" if i % 7 else "room", int(rng.integers(21, 400)), *map(lambda x: None if x is None else float(x), p), when) for i, p in enumerate(places)]
    rows += [(5, "home", 50, 1.0, 1.0, when + dt.timedelta(1)), (6, "home", 30, 2.0, 2.0, when), (9999, "loft", 70, 0.0, 0.0, None)]
    listings = spark.createDataFrame(rows, LISTING)
    _check(listings)
    _check(listings, k=1)
    assert nearest_comparable_rents(listings.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_price_index_solves_the_whole_model(spark, data_dir, folder):
    sales = silver_sales(spark, f"{data_dir}/{folder}")
    got = {(r.borough_name, r.sale_year): (r.sales_count, r.price_index) for r in mix_adjusted_price_index(sales).collect()}
    rows = sales.where("sale_date is not null").select(
        "borough_name", "sale_date", "neighborhood", "building_class_category", "sale_price", "gross_square_feet").toPandas()
    name = lambda c: rows[c].map(lambda v: "none" if v is None else "=" + v.strip(" ").upper())
    rows = rows.assign(year=pd.to_datetime(rows["sale_date"]).dt.year, area=name("neighborhood"), kind=name("building_class_category"))
    want = {}
    for borough, part in rows.groupby("borough_name"):
        years = pd.get_dummies(part["year"]).astype(float)
        free = np.hstack([pd.get_dummies(part["area"]), pd.get_dummies(part["kind"]), np.log(part[["gross_square_feet"]].astype(float))]).astype(float)
        # The penalty as one more row for each penalised effect.
        design = np.vstack([np.hstack([years, free]), np.hstack([np.zeros((free.shape[1], years.shape[1])), np.eye(free.shape[1])])])
        target = np.concatenate([np.log(part["sale_price"].astype(float)), np.zeros(free.shape[1])])
        effects = np.linalg.lstsq(design, target, rcond=None)[0]
        for i, year in enumerate(years.columns):
            want[borough, year] = (int((part["year"] == year).sum()), 100 * math.exp(effects[i] - effects[0]))
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key], rel=1e-6) for key in want)
