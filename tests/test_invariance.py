"""Results do not depend on input row order, shuffle partition count or the
session's ANSI setting."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelake.plans import areas, boroughs, rankings, seasonal
from estatelake.plans.cleaning import clean_listings, clean_property_sales, clean_weather
from estatelake.sources.raw import raw_listings, raw_sales, raw_weather
from tests.compare import assert_same_rows, spark_rows


def _results(spark, src, shuffle_rows: bool):
    def prep(df):
        return df.repartition(7, F.rand(11)) if shuffle_rows else df
    listings = clean_listings(prep(raw_listings(spark, src)))
    sales = clean_property_sales(prep(raw_sales(spark, src)), as_of="2025-12-31", copy_key=["_c0"])
    weather = clean_weather(prep(raw_weather(spark, src)))
    opps = areas.investment_opportunities(areas.property_stats(sales), areas.neighborhood_stats(listings))
    return {
        "property_revenue": spark_rows(boroughs.property_revenue(listings, sales)),
        "top_properties": spark_rows(rankings.top_properties(sales, opps)),
        "top_listings": spark_rows(rankings.top_listings(listings, opps)),
        "seasonal_trends": spark_rows(seasonal.seasonal_trends(listings, sales, weather)),
        "weather": spark_rows(weather),
    }


@pytest.fixture(scope="module")
def baseline(spark, data_dir):
    return _results(spark, f"{data_dir}/odd", shuffle_rows=False)


@pytest.mark.parametrize("ansi,partitions,shuffle_rows", [("false", "3", False), ("true", "23", True)])
def test_same_results(spark, data_dir, baseline, ansi, partitions, shuffle_rows):
    before = {k: spark.conf.get(k) for k in ("spark.sql.ansi.enabled", "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        other = _results(spark, f"{data_dir}/odd", shuffle_rows)
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    for name, rows in baseline.items():
        assert_same_rows(other[name], rows, ordered=name.startswith("top_")), name
