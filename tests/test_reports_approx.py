"""Approximate reports checked against exact brute-force answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from estatelake.jobs.inputs import silver_listings, silver_sales
from estatelake.plans import reports


def _rank_ok(sorted_values, value, q):
    n = len(sorted_values)
    target = math.ceil(q * n)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - target) <= 0.01 * n for p in positions)


@pytest.fixture(scope="module")
def sales(spark, data_dir):
    return silver_sales(spark, f"{data_dir}/sf0.01")


def test_quartiles_within_rank_error(sales):
    prices = {}
    for r in sales.select("borough_name", "sale_price").collect():
        prices.setdefault(r[0], []).append(r[1])
    out = reports.approx_sale_price_quantiles(sales).collect()
    assert {r["borough_name"] for r in out} == set(prices)
    for r in out:
        vals = sorted(prices[r["borough_name"]])
        assert r["sales_count"] == len(vals)
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75")):
            assert _rank_ok(vals, r[col], q), (r["borough_name"], col)


def test_area_medians_within_rank_error(spark, data_dir, sales):
    out = reports.approx_area_median_prices(sales).collect()
    pdf = (sales.filter("neighborhood IS NOT NULL")
           .select(F.upper(F.trim("neighborhood")).alias("a"), "borough_name", "sale_price").toPandas())
    groups = {k: sorted(g["sale_price"]) for k, g in pdf.groupby(["a", "borough_name"])}
    assert len(out) == len(groups)
    for r in out:
        vals = groups[(r["area_name"], r["borough_name"])]
        assert r["sales_count"] == len(vals) and _rank_ok(vals, r["median_sale_price"], 0.5)
    rents = reports.approx_area_median_rents(silver_listings(spark, f"{data_dir}/sf0.01")).collect()
    assert all(r["median_price"] > 20 for r in rents)


def test_distinct_addresses_within_five_percent(sales):
    exact = {r[0]: (r[1], r[2]) for r in sales.groupBy("borough_name").agg(
        F.count(F.lit(1)), F.countDistinct(F.upper(F.trim("address")))).collect()}
    for r in reports.approx_distinct_addresses(sales).collect():
        count, distinct = exact[r["borough_name"]]
        assert r["sales_count"] == count
        assert abs(r["distinct_addresses"] - distinct) <= 0.05 * distinct
