"""Current-state merges and streams, checked against the batch results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelake.jobs.inputs import AS_OF
from estatelake.jobs.sales_table import stored_sales
from estatelake.plans.cleaning import clean_listings, clean_property_sales
from estatelake.plans.snapshots import latest_listing_snapshot, upsert_listing_snapshots
from estatelake.sources.raw import raw_listings, raw_sales
from estatelake.sources.schemas import LISTINGS_SCHEMA, SALES_COPY_KEY
from estatelake.sources.tables import Lakehouse, publish, read_table
from estatelake.streaming import listings as listing_stream
from estatelake.streaming import sales as sales_stream
from tests.compare import assert_same_rows, spark_rows

T = dt.datetime(2024, 3, 1)


def _listing(i, price, scraped):
    # A made-up listing row for the test.
    return (i, "n", 1, "h", "Queens", "Astoria", 40.7, -73.9, "Private room", str(price), 2, 5, None, 1.0,
            200, scraped)


def test_upsert_rules(spark):
    stored = latest_listing_snapshot(clean_listings(spark.createDataFrame(
        [_listing(1, 100, T), _listing(2, 100, T), _listing(3, 100, T)], LISTINGS_SCHEMA)))
    batch = clean_listings(spark.createDataFrame(
        [_listing(1, 150, T + dt.timedelta(days=1)),   # later: replaces
         _listing(2, 175, T),                          # equal time: replaces
         _listing(3, 190, T - dt.timedelta(days=1)),   # older, arrived late: ignored
         _listing(4, 120, T)], LISTINGS_SCHEMA))        # new id: inserted
    merged = upsert_listing_snapshots(stored, batch)
    prices = {r["id"]: r["price"] for r in merged.collect()}
    assert prices == {1: 150, 2: 175, 3: 100, 4: 120}
    again = {r["id"]: r["price"] for r in upsert_listing_snapshots(merged, batch).collect()}
    assert again == prices


def test_upsert_equals_snapshot_of_whole_table(spark, data_dir):
    raw = raw_listings(spark, f"{data_dir}/odd")
    cutoff = raw.agg(F.percentile_approx("last_scraped", 0.5)).first()[0]
    initial = raw.filter(F.col("last_scraped").isNull() | (F.col("last_scraped") <= F.lit(cutoff)))
    batch = raw.filter(F.col("last_scraped") > F.lit(cutoff))
    merged = upsert_listing_snapshots(latest_listing_snapshot(clean_listings(initial)), clean_listings(batch))
    whole = latest_listing_snapshot(clean_listings(raw))
    key = ["id", "last_scraped"]
    assert sorted(tuple(r) for r in merged.select(*key).collect()) == sorted(
        tuple(r) for r in whole.select(*key).collect())


def _land(spark, df, landing, parts):
    pos = df.withColumn("_p", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(parts)))
    return [pos.filter(F.col("_p") == i).drop("_p") for i in range(parts)]


@pytest.fixture()
def lake(scratch_dir):
    return Lakehouse(f"{scratch_dir}/lake")


def test_sales_stream_survives_restart(spark, data_dir, scratch_dir, lake):
    raw = raw_sales(spark, f"{data_dir}/odd")
    chunks = _land(spark, raw, f"{scratch_dir}/landing", 4)
    checkpoint = f"{scratch_dir}/checkpoint"
    for run in (chunks[:2], chunks[2:]):
        for i, chunk in enumerate(run):
            chunk.write.mode("append").parquet(f"{scratch_dir}/landing/run-{id(run)}-{i}")
        sales_stream.start_sales_to_silver(spark, f"{scratch_dir}/landing", lake, checkpoint,
                                           as_of=AS_OF).awaitTermination()
    silver = stored_sales(spark)
    expected = clean_property_sales(raw, as_of=AS_OF, copy_key=SALES_COPY_KEY)
    assert_same_rows(spark_rows(silver), spark_rows(expected.select(*silver.columns)))
    sales_stream.start_sales_to_silver(spark, f"{scratch_dir}/landing", lake, checkpoint,
                                       as_of=AS_OF).awaitTermination()
    assert stored_sales(spark).count() == expected.count()


def test_new_sales_join_a_table_built_in_one_go(spark, data_dir, scratch_dir, lake):
    raw = raw_sales(spark, f"{data_dir}/odd")
    first = raw.filter(F.pmod(F.xxhash64("_c0"), F.lit(2)) == 0)
    rest = raw.filter(F.pmod(F.xxhash64("_c0"), F.lit(2)) == 1).unionByName(first.limit(40))
    clean = lambda df: clean_property_sales(df, as_of=AS_OF, copy_key=SALES_COPY_KEY)
    publish(clean(first), lake, "silver", "property_sales")
    rest.write.parquet(f"{scratch_dir}/landing/rest")
    run = lambda checkpoint: sales_stream.start_sales_to_silver(
        spark, f"{scratch_dir}/landing", lake, f"{scratch_dir}/{checkpoint}", as_of=AS_OF, loaded=first).awaitTermination()
    run("checkpoint")
    silver = stored_sales(spark)
    assert_same_rows(spark_rows(silver), spark_rows(clean(raw).select(*silver.columns)))
    count = silver.count()
    run("checkpoint")
    run("lost-checkpoint")  # all files come again
    assert stored_sales(spark).count() == count


def test_files_that_number_their_rows_alike_are_loaded_in_full(spark, data_dir, scratch_dir, lake):
    raw = raw_sales(spark, f"{data_dir}/sf0.001").dropDuplicates(["_c0"]).orderBy("_c0")
    first, second = raw.limit(600), raw.offset(600)
    second = second.withColumn("_c0", F.col("_c0") - second.agg(F.min("_c0")).first()[0])
    second.write.parquet(f"{scratch_dir}/landing/0")
    first.write.parquet(f"{scratch_dir}/landing/1")  # both in one batch
    whole = clean_property_sales(raw, as_of=AS_OF)
    sales_stream.start_sales_to_silver(spark, f"{scratch_dir}/landing", lake, f"{scratch_dir}/a", as_of=AS_OF).awaitTermination()
    assert stored_sales(spark).count() == whole.count()
    first.write.parquet(f"{scratch_dir}/landing/2")  # a file landed again adds nothing
    sales_stream.start_sales_to_silver(spark, f"{scratch_dir}/landing", lake, f"{scratch_dir}/a", as_of=AS_OF).awaitTermination()
    assert_same_rows(spark_rows(stored_sales(spark)), spark_rows(whole))
    sales_stream.start_borough_prices(spark, f"{scratch_dir}/landing", lake, f"{scratch_dir}/b", as_of=AS_OF).awaitTermination()
    assert sum(r["sales_count"] for r in read_table(spark, "gold", "borough_prices_live").collect()) == whole.count()


def test_borough_prices_stream(spark, data_dir, scratch_dir, lake):
    raw = raw_sales(spark, f"{data_dir}/sf0.001")
    checkpoint = f"{scratch_dir}/checkpoint"
    for i, chunk in enumerate(_land(spark, raw, None, 2)):
        chunk.write.parquet(f"{scratch_dir}/landing/{i}")
        sales_stream.start_borough_prices(spark, f"{scratch_dir}/landing", lake, checkpoint,
                                          as_of=AS_OF).awaitTermination()
    live = {r["borough_name"]: r for r in read_table(spark, "gold", "borough_prices_live").collect()}
    cleaned = clean_property_sales(raw, as_of=AS_OF)
    expected = {r[0]: (r[1], r[2]) for r in cleaned.groupBy("borough_name").agg(
        F.count(F.lit(1)), F.round(F.avg("sale_price"), 2)).collect()}
    assert {k: (v["sales_count"], v["avg_property_price"]) for k, v in live.items()} == expected


def test_listing_stream_equals_latest_snapshot(spark, data_dir, scratch_dir, lake):
    raw = raw_listings(spark, f"{data_dir}/sf0.001")
    checkpoint = f"{scratch_dir}/checkpoint"
    for i, chunk in enumerate(_land(spark, raw, None, 3)):
        chunk.write.parquet(f"{scratch_dir}/landing/{i}")
        listing_stream.start_listing_latest(spark, f"{scratch_dir}/landing", lake, checkpoint).awaitTermination()
    table = listing_stream.compact_listing_changes(spark, lake)
    assert table.count() == table.select("id").distinct().count()
    whole = latest_listing_snapshot(clean_listings(raw))
    key = ["id", "last_scraped"]
    assert sorted(tuple(r) for r in table.select(*key).collect()) == sorted(
        tuple(r) for r in whole.select(*key).collect())


def test_monthly_windows_close_after_lateness(spark, data_dir, scratch_dir):
    raw = raw_sales(spark, f"{data_dir}/sf0.001")
    raw.write.parquet(f"{scratch_dir}/landing/0")
    out = f"{scratch_dir}/windows"
    sales_stream.start_monthly_windows(spark, f"{scratch_dir}/landing", out, f"{scratch_dir}/ckpt",
                                       as_of=AS_OF).awaitTermination()
    windows = spark.read.parquet(out)
    cleaned = clean_property_sales(raw, as_of=AS_OF).filter("sale_date IS NOT NULL")
    latest = cleaned.agg(F.max("sale_date")).first()[0]
    emitted = {(r["borough_name"], r["month"]): r["sales_count"] for r in windows.collect()}
    exact = {(r[0], r[1]): r[2] for r in cleaned.groupBy(
        "borough_name", F.trunc("sale_date", "month")).count().collect()}
    assert emitted and set(emitted) <= set(exact)
    assert all(m < latest for _, m in emitted)
    assert all(emitted[k] <= exact[k] for k in emitted)


def test_listing_stream_ignores_late_older_scrapes(spark, scratch_dir, lake):
    later = T + dt.timedelta(days=2)
    batches = [
        [_listing(1, 100, later), _listing(2, 100, T)],
        [_listing(1, 300, T),             # older scrape arriving late: ignored
         _listing(2, 250, T),             # same scrape time, later batch: replaces
         _listing(3, 90, T)],             # new id
    ]
    checkpoint = f"{scratch_dir}/checkpoint"
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, LISTINGS_SCHEMA).write.parquet(f"{scratch_dir}/landing/{i}")
        listing_stream.start_listing_latest(spark, f"{scratch_dir}/landing", lake, checkpoint).awaitTermination()
    current = {r["id"]: r["price"] for r in listing_stream.current_listings(spark, lake).collect()}
    assert current == {1: 100, 2: 250, 3: 90}
