"""Property sales as a stream of landed files.

The file source records in its checkpoint which files each micro-batch
consumed, so a restart reads no file twice.  Copies of sales stored earlier are
recognised by hashes of all their columns and left out.  The row index ``_c0`` alone would not do: every
file may number its rows from 0.  Lateness never drops a sale from silver.

Run with ``available_now=True`` the same job is an incremental batch: it
loads only files landed since the last run (``append_new_sales``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelake.jobs import sales_table
from estatelake.operators.copies import ROW_KEYS, with_row_keys
from estatelake.operators.lineage import checkpoint_root
from estatelake.plans.cleaning import clean_property_sales
from estatelake.sources.schemas import PROPERTY_SALES_SCHEMA
from estatelake.sources.tables import SILVER, Lakehouse, publish, stored_here

# Files taken per micro-batch; bounds the work of one batch.
MAX_FILES_PER_BATCH = 64


def sales_stream(spark: SparkSession, landing_path: str, file_format: str = "parquet",
                 max_files: int = MAX_FILES_PER_BATCH) -> DataFrame:
    """Raw sales rows of files landing below ``landing_path``."""
    return (spark.readStream.format(file_format).schema(PROPERTY_SALES_SCHEMA)
            .option("maxFilesPerTrigger", max_files)
            .option("recursiveFileLookup", "true")
            .load(landing_path))


def cleaned_sales_stream(spark: SparkSession, landing_path: str, as_of: dt.date | str | None = None,
                         file_format: str = "parquet") -> DataFrame:
    """Sales cleaned row by row as in silver, copies of earlier rows dropped."""
    return clean_property_sales(with_row_keys(sales_stream(spark, landing_path, file_format)), as_of=as_of,
                                copy_key=ROW_KEYS).drop(*ROW_KEYS)


def stream_checkpoint(spark: SparkSession, name: str) -> str:
    """A checkpoint folder for stream ``name`` below the session's shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/streams/{name}"


def start_sales_to_silver(spark: SparkSession, landing_path: str, lake: Lakehouse,
                          checkpoint: str, as_of: dt.date | str | None = None,
                          available_now: bool = True, file_format: str = "parquet",
                          loaded: DataFrame | None = None) -> StreamingQuery:
    """Add the cleaned rows of new files to ``silver.property_sales``.

    Each batch writes its own rows only, see :mod:`estatelake.jobs.sales_table`, and adds nothing
    twice if it runs again after a stop.  A table that was stored as a whole cannot tell
    copies: pass the raw rows it was built from as ``loaded``, and the first batch stores it anew.
    """
    def add(batch: DataFrame, _epoch: int) -> None:
        session = batch.sparkSession
        if sales_table.grows_by_loads(session, lake):
            sales_table.add_sales(batch, as_of)
        elif loaded is not None:
            sales_table.store_sales(loaded, lake, as_of)
            sales_table.add_sales(batch, as_of)
        elif stored_here(session, lake, SILVER, sales_table.NAME):
            raise ValueError("silver.property_sales was stored as a whole: pass the raw rows it holds as `loaded`")
        else:
            sales_table.store_sales(batch, lake, as_of)

    writer = (sales_stream(spark, landing_path, file_format).writeStream.foreachBatch(add)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def borough_prices_stream(cleaned: DataFrame) -> DataFrame:
    """Running count and mean sale price per borough."""
    return (cleaned.groupBy("borough_name")
            .agg(F.count(F.lit(1)).alias("sales_count"), F.avg("sale_price").alias("_avg")))


def start_borough_prices(spark: SparkSession, landing_path: str, lake: Lakehouse, checkpoint: str,
                         as_of: dt.date | str | None = None, available_now: bool = True,
                         file_format: str = "parquet") -> StreamingQuery:
    """Keep ``gold.borough_prices_live`` equal to the running state per borough.

    The aggregate state lives in the checkpoint; every batch rewrites the
    small result table (one row per borough) as a new version.
    """
    def write(batch: DataFrame, _epoch: int) -> None:
        out = batch.select("borough_name", "sales_count",
                           F.round(F.col("_avg"), 2).alias("avg_property_price"))
        publish(out, lake, "gold", "borough_prices_live")

    writer = (borough_prices_stream(cleaned_sales_stream(spark, landing_path, as_of, file_format))
              .writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def monthly_windows_stream(cleaned: DataFrame, lateness_days: int = 90) -> DataFrame:
    """Sales count and total per borough and calendar month of sale, in
    event time.  A sale up to ``lateness_days`` older than the newest one seen is
    always counted.  Months are told by their first day, up to 31 days before the
    sale, so a month stays open that much longer."""
    months = (cleaned.filter(F.col("sale_date").isNotNull())
              .withColumn("month_start", F.date_trunc("month", F.col("sale_date").cast("timestamp")))
              .withWatermark("month_start", f"{lateness_days + 31} days"))
    return (months.groupBy("borough_name", "month_start")
            .agg(F.count(F.lit(1)).alias("sales_count"),
                 F.sum(F.col("sale_price").cast("bigint")).alias("total_sale_price"))
            .select("borough_name", F.col("month_start").cast("date").alias("month"),
                    "sales_count", "total_sale_price"))


def start_monthly_windows(spark: SparkSession, landing_path: str, output_path: str, checkpoint: str,
                          as_of: dt.date | str | None = None, lateness_days: int = 90,
                          available_now: bool = True, file_format: str = "parquet") -> StreamingQuery:
    """Append each closed (borough, month) window to ``output_path``."""
    writer = (monthly_windows_stream(cleaned_sales_stream(spark, landing_path, as_of, file_format), lateness_days)
              .writeStream.outputMode("append").format("parquet")
              .option("path", output_path).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
