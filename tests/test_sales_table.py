"""The sales table that grows by loads: stops, restatements, compaction and gold updates."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from estatelake.jobs import sales_table
from estatelake.jobs.inputs import AS_OF, silver_listings
from estatelake.jobs.updates import update_gold_with_new_sales
from estatelake.plans import areas, boroughs
from estatelake.plans.cleaning import clean_property_sales
from estatelake.sources.raw import raw_sales
from estatelake.sources.tables import Lakehouse, publish, read_table
from tests.compare import assert_same_rows, spark_rows


@pytest.fixture()
def lake(scratch_dir):
    return Lakehouse(f"{scratch_dir}/lake")


def _parts(raw, n):
    return [raw.where(F.pmod(F.xxhash64("_c0"), F.lit(n)) == i) for i in range(n)]


def _files(spark, where="true"):
    rows = spark.table(sales_table.TABLE).where(where).select("_metadata.file_path").distinct().collect()
    return {r[0] for r in rows}


def _same(df, expected):
    assert_same_rows(spark_rows(df), spark_rows(expected.select(*df.columns)))


def test_a_load_adds_files_and_can_run_again(spark, data_dir, lake):
    raw = raw_sales(spark, f"{data_dir}/odd")
    first, second = _parts(raw, 2)
    sales_table.store_sales(first, lake, AS_OF)
    before = _files(spark)
    # A load that stopped after some of its rows, with a new year's files not yet registered.
    sales_table.add_sales(second.limit(50), AS_OF)
    year = spark.table(sales_table.TABLE).agg(F.max("sale_year")).first()[0]
    spark.sql(f"ALTER TABLE {sales_table.TABLE} DROP PARTITION (sale_year={year})")
    sales_table.add_sales(second, AS_OF)
    sales_table.add_sales(second, AS_OF)
    assert before <= _files(spark)
    _same(sales_table.stored_sales(spark), clean_property_sales(raw, as_of=AS_OF))


def test_restating_a_year_leaves_other_files_alone(spark, data_dir, lake):
    raw = raw_sales(spark, f"{data_dir}/sf0.001")
    whole = clean_property_sales(raw, as_of=AS_OF)
    sales_table.store_sales(raw, lake, AS_OF)
    others = _files(spark, "sale_year <> 2020 or sale_year is null")
    corrected = raw.where("sale_date like '2020-%' and _c0 % 2 = 1")
    for _ in range(2):
        out = sales_table.restate_sales_year(corrected, lake, 2020, AS_OF)
        expected = whole.where("sale_date is null or year(sale_date) <> 2020").unionByName(
            clean_property_sales(corrected, as_of=AS_OF))
        _same(out, expected)
    assert _files(spark, "sale_year <> 2020 or sale_year is null") == others
    with pytest.raises(ValueError):
        sales_table.restate_sales_year(corrected, lake, 2021, AS_OF)
    assert sales_table.restate_sales_year(corrected.limit(0), lake, 2020, AS_OF).where("year(sale_date) = 2020").isEmpty()


def test_compaction_bounds_files_per_year(spark, data_dir, lake):
    raw = raw_sales(spark, f"{data_dir}/odd")
    first, *others = _parts(raw, 4)
    sales_table.store_sales(first, lake, AS_OF)
    for part in others:
        sales_table.add_sales(part, AS_OF)
    expected = clean_property_sales(raw, as_of=AS_OF)
    per_year = {r[0]: r[1] for r in expected.groupBy(F.year("sale_date")).count().collect()}
    for limit in (1_000_000, 7):
        out = {r.sale_year: (r.sales_count, r.file_count) for r in sales_table.compact_sales_by_year(spark, lake, limit).collect()}
        assert {year: n for year, (n, _) in out.items()} == per_year
        for n, files in out.values():
            needed = -(-n // limit)
            assert files == 1 if needed == 1 else needed <= files <= 2 * needed
        sizes = spark.table(sales_table.TABLE).groupBy("_metadata.file_path").count()
        assert sizes.agg(F.max("count")).first()[0] <= limit
        files = _files(spark)
        sales_table.compact_sales_by_year(spark, lake, limit)
        assert _files(spark) == files
        _same(sales_table.stored_sales(spark), expected)
    sales_table.add_sales(raw, AS_OF)  # all known, wherever compaction put them
    assert sales_table.stored_sales(spark).count() == sum(per_year.values())


def test_gold_follows_new_sales(spark, data_dir, lake):
    raw, listings = raw_sales(spark, f"{data_dir}/sf0.001"), silver_listings(spark, f"{data_dir}/sf0.001")
    publish(listings, lake, "silver", "listings")

    def check():
        sales = sales_table.stored_sales(spark)
        nstats, pstats = areas.neighborhood_stats(listings), areas.property_stats(sales)
        _same(read_table(spark, "gold", "property_stats"), pstats)
        _same(read_table(spark, "gold", "property_revenue"), boroughs.property_revenue(listings, sales))
        _same(read_table(spark, "gold", "rental_yield"), areas.rental_yield_by_area(nstats, pstats))
        _same(read_table(spark, "gold", "investment_opportunities"), areas.investment_opportunities(pstats, nstats))

    first, *others = _parts(raw, 3)
    sales_table.store_sales(first, lake, AS_OF)
    update_gold_with_new_sales(spark, lake)
    for part in others:
        sales_table.add_sales(part, AS_OF)
        update_gold_with_new_sales(spark, lake)
    sales_table.compact_sales_by_year(spark, lake)
    update_gold_with_new_sales(spark, lake)  # nothing new
    check()
    sales_table.restate_sales_year(raw.where("sale_date like '2020-%' and _c0 % 2 = 1"), lake, 2020, AS_OF)
    update_gold_with_new_sales(spark, lake, restated_years=(2020,))
    check()
