"""Physical-plan checks: the relational jobs stay in the JVM, prune columns
at the scan, never funnel data through one partition, and limit ranks
before shuffling."""

from __future__ import annotations

import contextlib
import io

import pytest

from estatelake.jobs.inputs import silver_listings, silver_sales, silver_weather
from estatelake.jobs.sales_table import not_stored
from estatelake.operators.copies import with_row_keys
from estatelake.plans import areas, boroughs, rankings, reports, seasonal
from estatelake.plans.area_matches import suggest_area_matches
from estatelake.plans.cleaning import tag_listings, tag_sales, tag_weather
from estatelake.plans.comparables import nearest_comparable_rents
from estatelake.sources.raw import raw_listings, raw_sales, raw_weather

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    src = f"{data_dir}/sf0.001"
    return (silver_listings(spark, src), silver_sales(spark, src), silver_weather(spark, src),
            raw_listings(spark, src), raw_sales(spark, src), raw_weather(spark, src))


def _frames(inputs):
    listings, sales, weather, raw_l, raw_s, raw_w = inputs
    nstats, pstats = areas.neighborhood_stats_keyed(listings), areas.property_stats_keyed(sales)
    opps = areas.investment_opportunities(pstats, nstats)
    return {
        "property_revenue": boroughs.property_revenue(listings, sales),
        "investment_opportunities": opps,
        "unmatched_areas": areas.unmatched_areas(nstats, pstats),
        "top_properties": rankings.top_properties(sales, opps),
        "top_listings": rankings.top_listings(listings, opps),
        "seasonal_trends": seasonal.seasonal_trends(listings, sales, weather),
        "property_types": seasonal.property_types(
            listings, sales, rankings.high_demand_neighborhoods(areas.neighborhood_stats(listings))),
        "monthly_sales_weather": seasonal.monthly_sales_weather(sales, weather),
        "yearly_area_prices": reports.yearly_area_prices(sales),
        "approx_sale_price_quantiles": reports.approx_sale_price_quantiles(sales),
        "tag_listings": tag_listings(raw_l),
        "tag_sales": tag_sales(raw_s, copy_key=["_c0"]),
        "tag_weather": tag_weather(raw_w),
    }


def test_relational_jobs_run_in_the_jvm(inputs):
    for name, df in _frames(inputs).items():
        text = plan(df)
        assert not any(node in text for node in PYTHON_NODES), name


def test_no_single_partition_shuffles(inputs):
    for name, df in _frames(inputs).items():
        assert "SinglePartition" not in plan(df), name


def test_scan_reads_only_needed_columns(inputs):
    text = plan(boroughs.borough_sale_prices(inputs[1]))
    schema = [line for line in text.splitlines() if "ReadSchema" in line][0]
    assert "address" not in schema and "neighborhood" not in schema and "sale_date" not in schema
    assert "sale_price" in schema


def test_rank_is_limited_before_the_shuffle(inputs):
    text = plan(_frames(inputs)["top_properties"])
    assert "WindowGroupLimit" in text and "Partial" in text


def test_sales_filters_run_before_copy_removal(inputs):
    # A filter can reach the scan only if it sits below the copy-removal aggregate.
    text = plan(boroughs.borough_sale_prices(inputs[1]))
    assert "PushedFilters: [IsNotNull(borough), IsNotNull(sale_price)]" in text


def test_search_for_comparable_rents_has_a_small_plan(inputs):
    # Counted in the tree, before the details of each step.
    tree = plan(nearest_comparable_rents(inputs[0])).split("\n\n")[0]
    assert 0 < tree.count("Exchange") <= 20 and "Broadcast" not in tree


def test_loads_compare_with_stored_sales_without_a_broadcast(inputs):
    rows = with_row_keys(inputs[4])
    text = plan(not_stored(rows, rows))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_area_matches_work_on_areas_alone(inputs):
    assert "Scan parquet" not in plan(suggest_area_matches(inputs[0], inputs[1]))
