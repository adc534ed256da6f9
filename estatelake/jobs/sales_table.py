"""The silver sales table that grows load by load.

``silver.property_sales`` has one catalog partition per calendar year of sale;
sales without a date have their own.  A load adds files with its own rows only.
Compaction and restatements write a year's files anew and then point its
partition at them, so readers see the year as it was or as it is now, and no
other year's files are touched.  Each row carries the hashes that tell copies
of raw rows and the number of the load that brought it.

Readers need no care, but only one job at a time may change the table.  Files
that are no longer in use stay where they are.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.operators.copies import ROW_KEYS, with_row_keys
from estatelake.plans.cleaning import clean_property_sales
from estatelake.sources.schemas import PROPERTY_SALES_SCHEMA
from estatelake.sources.tables import SILVER, Lakehouse, ensure_layers, new_version, read_table, stored_here

NAME = "property_sales"
TABLE = Lakehouse.qualified(SILVER, NAME)
YEAR, LOAD = "sale_year", "load_id"
# Most sales in one file of a compacted year.
MAX_ROWS_PER_FILE = 1_000_000
# Folder that Spark writes rows without a partition value to.
NO_YEAR_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def grows_by_loads(spark: SparkSession, lake: Lakehouse) -> bool:
    """Whether silver sales exist in this lakehouse in the form described above."""
    return stored_here(spark, lake, SILVER, NAME) and LOAD in spark.table(TABLE).columns


def stored_sales(spark: SparkSession) -> DataFrame:
    """Silver sales with the columns that cleaning gives them."""
    return read_table(spark, SILVER, NAME).drop(*ROW_KEYS, LOAD, YEAR)


def in_years(years: list[int | None]) -> Column:
    """Whether a stored sale is of one of ``years``; None stands for sales without a date."""
    dated = F.coalesce(F.col(YEAR).isin([y for y in years if y is not None]), F.lit(False))
    return dated | F.col(YEAR).isNull() if None in years else dated


def store_sales(raw: DataFrame, lake: Lakehouse, as_of: dt.date | str | None = None) -> DataFrame:
    """Clean the raw sales and store them as a new ``silver.property_sales`` that later loads can add to."""
    spark = raw.sparkSession
    rows = _cleaned(raw, as_of).withColumn(LOAD, F.lit(_load_number(None)))
    ensure_layers(spark, (SILVER,))
    path = new_version(lake, SILVER, NAME)
    staged = f"{TABLE}_{path.rsplit('-', 1)[1]}"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in _in_table_order(rows).schema)
    spark.sql(f"CREATE TABLE {staged} ({columns}) USING parquet PARTITIONED BY ({YEAR}) LOCATION {_quoted(path)}")
    _append(rows, staged)
    spark.sql(f"DROP TABLE IF EXISTS {TABLE}")
    spark.sql(f"ALTER TABLE {staged} RENAME TO {TABLE}")
    return stored_sales(spark)


def add_sales(raw: DataFrame, as_of: dt.date | str | None = None) -> None:
    """Clean the raw sales and add those that the table does not hold yet.

    Copies fall in the same year, so the hashes of the years at hand are all that is read.  A load
    that stopped half-way can simply run again: what it had stored by then is recognised.
    """
    spark = raw.sparkSession
    spark.catalog.recoverPartitions(TABLE)  # years whose files a stopped load wrote but did not register
    stored = read_table(spark, SILVER, NAME)
    rows = _cleaned(raw, as_of)
    years = [r[0] for r in rows.select(YEAR).distinct().collect()]
    new = not_stored(rows, stored.where(in_years(years)))
    _append(new.withColumn(LOAD, F.lit(_load_number(stored))), TABLE)


def not_stored(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The ``rows`` that ``stored`` has no copy of."""
    # Merged where the keys lie: a broadcast would bring the stored keys to the driver at every load.
    return rows.join(stored.select(*ROW_KEYS).hint("merge"), list(ROW_KEYS), "left_anti")


def restate_sales_year(corrected: DataFrame, lake: Lakehouse, year: int, as_of: dt.date | str | None = None) -> DataFrame:
    """Put the cleaned rows of ``corrected`` (raw sales) in place of all stored sales of ``year``.

    Only that year's files are written, and the year changes in one step.  A file with cleaned
    rows of another date is refused.  Running again changes nothing.  Withdrawn sales are
    forgotten: if their old file lands once more, they come back.
    """
    spark = corrected.sparkSession
    rows = _cleaned(corrected, as_of)
    if not rows.where(~in_years([year])).isEmpty():
        raise ValueError(f"the corrected file holds sales that are not of {year}")
    path = new_version(lake, SILVER, NAME)
    rows = rows.withColumn(LOAD, F.lit(_load_number(read_table(spark, SILVER, NAME))))
    _in_table_order(rows).drop(YEAR).write.parquet(path)
    spark.sql(f"ALTER TABLE {TABLE} ADD IF NOT EXISTS PARTITION ({YEAR}={year}) LOCATION {_quoted(path)}")
    _point(spark, year, path)
    return stored_sales(spark)


def compact_sales_by_year(spark: SparkSession, lake: Lakehouse, max_rows: int = MAX_ROWS_PER_FILE) -> DataFrame:
    """Rewrite the years that many loads have scattered over many files; returns sales and files per year.

    A year of at most ``max_rows`` sales gets one file.  A larger one gets files of at most ``max_rows``,
    at most twice as many as it needs.  Years already in that state are left alone.
    """
    needed = F.ceil(F.col("sales_count") / max_rows)
    scattered = (F.col("largest") > max_rows) | (F.col("file_count") > F.when(needed > 1, 2 * needed).otherwise(1))
    todo = _files_per_year(spark).where(scattered).select(YEAR, needed.alias("_files")).collect()
    if todo:
        path = new_version(lake, SILVER, NAME)
        years = spark.createDataFrame(todo, f"{YEAR} int, _files bigint").withColumnRenamed(YEAR, "_year")
        rows = read_table(spark, SILVER, NAME).where(in_years([r[YEAR] for r in todo]))
        # Hashing gives parts of about equal size.  Spark starts a further file where one exceeds the limit,
        # which adds less than one file per part.
        part = F.pmod(F.xxhash64(*ROW_KEYS), F.col("_files"))
        (rows.join(F.broadcast(years), F.col(YEAR).eqNullSafe(F.col("_year")))  # one row per year
         .withColumn("_part", part).repartition(YEAR, "_part").select(*rows.columns)
         .write.option("maxRecordsPerFile", max_rows).partitionBy(YEAR).parquet(path))
        for row in todo:
            _point(spark, row[YEAR], f"{path}/{YEAR}={NO_YEAR_FOLDER if row[YEAR] is None else row[YEAR]}")
    return _files_per_year(spark).select(YEAR, "sales_count", F.col("file_count").cast("int").alias("file_count"))


def _cleaned(raw: DataFrame, as_of: dt.date | str | None) -> DataFrame:
    typed = raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in PROPERTY_SALES_SCHEMA])
    return (clean_property_sales(with_row_keys(typed), as_of=as_of, copy_key=ROW_KEYS)
            .withColumn(YEAR, F.year("sale_date")))


def _in_table_order(rows: DataFrame) -> DataFrame:
    last = (*ROW_KEYS, LOAD, YEAR)
    return rows.select(*[c for c in rows.columns if c not in last], *last)


def _append(rows: DataFrame, table: str) -> None:
    # Brings a year's rows together, and splits years too large for one task.
    _in_table_order(rows).hint("rebalance", YEAR).write.insertInto(table)


def _load_number(stored: DataFrame | None) -> int:
    """A number above those of all earlier loads."""
    latest = stored.agg(F.max(LOAD)).first()[0] if stored is not None else None
    return max(time.time_ns() // 1000, (latest or 0) + 1)


def _files_per_year(spark: SparkSession) -> DataFrame:
    return (read_table(spark, SILVER, NAME).groupBy(YEAR, F.col("_metadata.file_path").alias("_file")).count()
            .groupBy(YEAR).agg(F.sum("count").alias("sales_count"), F.count("_file").alias("file_count"),
                               F.max("count").alias("largest")))


def _point(spark: SparkSession, year: int | None, path: str) -> None:
    value = "NULL" if year is None else year
    spark.sql(f"ALTER TABLE {TABLE} PARTITION ({YEAR}={value}) SET LOCATION {_quoted(path)}")
    spark.catalog.refreshTable(TABLE)


def _quoted(path: str) -> str:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
