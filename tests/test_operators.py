"""Operators checked against brute-force forms on small rows made here."""

from __future__ import annotations

import random
import time

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from estatelake.operators.columns import DuplicateColumnError, sanitize_names, suffix_repeated
from estatelake.operators.copies import mark_surviving_copy, skip_leading
from estatelake.operators.lineage import cut_lineage
from estatelake.operators.ranking import rank_within, top_n
from estatelake.operators.trimming import trimmed_means


def test_skip_leading_equals_row_number(spark):
    rng = random.Random(3)
    rows = list({(rng.choice([None, "a", "b", "2017-01-01", "2018"]), rng.randint(0, 5)) for _ in range(60)})
    df = spark.createDataFrame(rows, "location string, v int")
    w = Window.orderBy(F.col("location").asc_nulls_first(), F.col("v").asc_nulls_first())
    expected = sorted(df.withColumn("rn", F.row_number().over(w)).filter("rn > 7").drop("rn").collect())
    assert sorted(skip_leading(df, "location", 7).collect()) == expected
    assert skip_leading(df, "location", 0).count() == len(rows)
    assert skip_leading(df, "location", 1000).count() == 0


def test_surviving_copy_marks_one_per_group(spark):
    rows = [(1, "x")] * 5 + [(2, None)] * 3 + [(3, "y")]
    out = mark_surviving_copy(spark.createDataFrame(rows, "k int, s string")).collect()
    survivors = [(r["k"], r["s"]) for r in out if r["_survivor"]]
    assert sorted(survivors, key=str) == sorted({(1, "x"), (2, None), (3, "y")}, key=str)
    assert len(out) == len(rows)


def test_rank_within_keeps_ties(spark):
    rows = [("a", 10.0)] * 4 + [("a", 5.0), ("b", 1.0), ("b", 2.0), ("b", 3.0), ("b", 0.5)]
    out = rank_within(spark.createDataFrame(rows, "g string, s double"), ["g"], "s", 3).collect()
    by = {}
    for r in out:
        by.setdefault(r["g"], []).append(r["rank"])
    assert sorted(by["a"]) == [1, 1, 1, 1]
    assert sorted(by["b"]) == [1, 2, 3]


def test_top_n_breaks_ties_on_other_columns(spark):
    rows = [("z", 5.0), ("a", 5.0), (None, 5.0), ("m", 9.0), ("q", 1.0)]
    out = top_n(spark.createDataFrame(rows, "name string, score double"), ["score"], 3).collect()
    assert [r["name"] for r in out] == ["m", None, "a"]


def test_header_names():
    assert suffix_repeated(["location", "New York", "New York", "New York"]) == [
        "location", "New York1", "New York2", "New York3"]
    assert suffix_repeated(["", "a"]) == ["_c0", "a"]
    assert sanitize_names([" SALE PRICE ", "LAND SQUARE FEET", "_c0"]) == ["SALE_PRICE", "LAND_SQUARE_FEET", "_c0"]
    with pytest.raises(DuplicateColumnError):
        sanitize_names([" SALE PRICE", "SALE PRICE "])


def _brute_trim(values, z):
    kept = np.array(values, dtype=float)
    rounds = 0
    while True:
        mean, sd = kept.mean(), kept.std()
        keep = np.abs(kept - mean) <= z * sd
        if keep.all():
            return len(values), len(kept), kept.mean(), rounds
        kept = kept[keep]
        rounds += 1


def test_trimmed_means_match_brute_force(spark):
    rng = np.random.default_rng(5)
    groups = {
        "flat": [100] * 20,
        "one_outlier": [100, 101, 99, 100, 102, 98] * 5 + [10000],
        "heavy_tail": list(rng.lognormal(12, 1.2, 400).astype(int)),
        "single": [7],
        "pair": [1, 1000],
    }
    rows = [(g, int(v)) for g, vs in groups.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v int")
    out = {r["g"]: r for r in trimmed_means(df, ["g"], "v", 3.0).collect()}
    for g, vs in groups.items():
        n, kept, mean, rounds = _brute_trim(vs, 3.0)
        assert (out[g]["sales_count"], out[g]["kept_count"], out[g]["rounds"]) == (n, kept, rounds), g
        assert out[g]["trimmed_mean"] == pytest.approx(mean, rel=1e-9), g


def test_price_at_the_boundary_stays(spark):
    """Of nine equal values and another one, the other lies exactly three deviations away."""
    rng = np.random.default_rng(3)
    pairs = [tuple(map(int, rng.integers(10_001, 2**31 - 1, 2))) for _ in range(400)]
    rows = [(g, v) for g, (a, b) in enumerate(pairs) for v in [a] * 9 + [b]]
    out = trimmed_means(spark.createDataFrame(rows, "g int, v int"), ["g"], "v").collect()
    assert len(out) == 400 and all((r["kept_count"], r["rounds"]) == (10, 0) for r in out)


def test_trimmed_area_prices_on_real_rows(spark, data_dir):
    from estatelake.jobs.inputs import silver_sales
    from estatelake.plans.reports import trimmed_area_sale_prices
    sales = silver_sales(spark, f"{data_dir}/sf0.001")
    out = {(r["area_name"], r["borough_name"]): r
           for r in trimmed_area_sale_prices(sales).collect()}
    pdf = sales.filter("neighborhood IS NOT NULL").select(
        F.upper(F.trim("neighborhood")).alias("a"), "borough_name", "sale_price").toPandas()
    for (a, b), grp in pdf.groupby(["a", "borough_name"]):
        n, kept, mean, rounds = _brute_trim(grp["sale_price"].tolist(), 3.0)
        r = out[(a, b)]
        assert (r["sales_count"], r["kept_count"], r["rounds"]) == (n, kept, rounds)
        assert r["trimmed_mean"] == pytest.approx(mean, rel=1e-9)
    assert len(out) == pdf.groupby(["a", "borough_name"]).ngroups


def test_session_sizing(spark):
    from estatelake.session import shuffle_partitions_for, tune_for_input
    assert shuffle_partitions_for(0) == 8
    assert shuffle_partitions_for(100 * 2**40) == 409600
    keys = ["spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    before = {k: spark.conf.get(k, None) for k in keys}
    applied = tune_for_input(spark, 10 * 2**30)
    assert applied["spark.sql.shuffle.partitions"] == "40"
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def test_shuffle_files_go_once_a_checkpoint_is_written(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "/shuffle_" in f}
    before, settings = files(), dict(spark.conf.getAll)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count()
    cut = cut_lineage(counts)
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert dict(spark.conf.getAll) == settings
    assert sorted(cut.collect()) == sorted(counts.collect())
