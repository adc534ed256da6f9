"""Inventory of raw files in a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_landing_files(spark: SparkSession, landing_path: str) -> DataFrame:
    """One row per non-empty file anywhere below ``landing_path``: its full
    path as the file system names it, its size in bytes and its last
    modification time.  Only file metadata is listed; contents are never read
    (the ``content`` column of the binary-file source is not selected, so
    Spark never opens the files)."""
    files = (spark.read.format("binaryFile")
             .option("recursiveFileLookup", "true")
             .load(landing_path))
    # Local files are named by their plain path; other file systems keep their URI.
    path = F.regexp_replace("path", r"^file:(//)?(?=/)", "")
    return (files.select(path.alias("path"), "length", F.col("modificationTime").alias("modification_time"))
            .filter(F.col("length") > 0))
