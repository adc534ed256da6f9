"""The full refresh: landing files to every bronze, silver and gold table.

Steps run in dependency order and each stored table is fully overwritten.
Later steps read the tables earlier steps stored, so every plan runs once.
Every table is written to a new version folder and swapped in when complete,
so running the refresh again after a stop at any point ends with exactly the
tables of one clean run: leftovers of the stopped run are never referenced.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from estatelake.functions import metrics as M
from estatelake.jobs.ingest import ingest_listings, ingest_property_sales, ingest_weather_workbooks
from estatelake.plans import areas, boroughs, rankings, seasonal
from estatelake.plans.cleaning import DEFAULT_SKIP_ROWS, clean_listings, clean_property_sales, clean_weather
from estatelake.sources.tables import BRONZE, GOLD, SILVER, Lakehouse, ensure_layers, publish, read_table


@dataclass(frozen=True)
class LandingLayout:
    """Folders below the landing path holding each raw source."""

    listings: str = "listings"
    property_sales: str = "property_sales"
    weather: str = "weather"


@dataclass(frozen=True)
class RefreshSettings:
    as_of: dt.date | None = None
    skip_rows: int = DEFAULT_SKIP_ROWS
    revenue_occupancy: float = M.REVENUE_OCCUPANCY
    yield_occupancy: float = M.YIELD_OCCUPANCY
    k: int = 3
    n: int = 10


def full_refresh(spark: SparkSession, landing_path: str, lake: Lakehouse,
                 settings: RefreshSettings = RefreshSettings(),
                 layout: LandingLayout = LandingLayout()) -> DataFrame:
    """Run every layer and return (layer, table_name, row_count) of the 16 tables written."""
    ensure_layers(spark)
    root = landing_path.rstrip("/")
    written: list[tuple[str, str]] = []

    def store(df: DataFrame, layer: str, name: str) -> DataFrame:
        written.append((layer, name))
        return publish(df, lake, layer, name)

    ingest_listings(spark, f"{root}/{layout.listings}", lake)
    ingest_property_sales(spark, f"{root}/{layout.property_sales}", lake)
    ingest_weather_workbooks(spark, f"{root}/{layout.weather}", lake)
    written += [(BRONZE, "listings"), (BRONZE, "property_sales"), (BRONZE, "weather")]

    store(clean_listings(read_table(spark, BRONZE, "listings")), SILVER, "listings")
    store(clean_property_sales(read_table(spark, BRONZE, "property_sales"), as_of=settings.as_of),
          SILVER, "property_sales")
    store(clean_weather(read_table(spark, BRONZE, "weather"), skip_rows=settings.skip_rows),
          SILVER, "weather")

    written += [(GOLD, name) for name in _store_gold(spark, lake, settings)]
    counts = [(layer, name, read_table(spark, layer, name).count()) for layer, name in written]
    return spark.createDataFrame(counts, "layer string, table_name string, row_count bigint")


def refresh_gold(spark: SparkSession, lake: Lakehouse, settings: RefreshSettings = RefreshSettings()) -> DataFrame:
    """Rebuild every gold table from the stored silver tables alone; returns (table_name, row_count)."""
    counts = [(name, read_table(spark, GOLD, name).count()) for name in _store_gold(spark, lake, settings)]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def _store_gold(spark: SparkSession, lake: Lakehouse, settings: RefreshSettings) -> list[str]:
    """Store the gold tables in dependency order; returns their names."""
    written: list[str] = []

    def store(df: DataFrame, name: str) -> DataFrame:
        written.append(name)
        return publish(df, lake, GOLD, name)

    listings, sales, weather = (read_table(spark, SILVER, name) for name in ("listings", "property_sales", "weather"))
    nstats = store(areas.neighborhood_stats(listings), "neighborhood_stats")
    pstats = store(areas.property_stats(sales), "property_stats")
    store(seasonal.weather_trends(weather), "weather_trends")
    store(boroughs.property_revenue(listings, sales, settings.revenue_occupancy), "property_revenue")
    store(rankings.high_demand_neighborhoods(nstats, settings.n), "high_demand_neighborhoods")
    store(areas.rental_yield_by_area(nstats, pstats, settings.yield_occupancy), "rental_yield")
    store(seasonal.seasonal_trends(listings, sales, weather), "seasonal_trends")
    opps = store(areas.investment_opportunities(pstats, nstats, settings.yield_occupancy),
                 "investment_opportunities")
    store(rankings.top_properties(sales, opps, settings.k, settings.n), "top_properties")
    store(rankings.top_listings(listings, opps, settings.k, settings.n), "top_listings")
    return written
