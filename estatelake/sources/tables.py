"""Stored tables of the bronze, silver and gold layers.

A table lives under ``{root}/{layer}/{name}/``.  Every write goes to a fresh
version folder below it and only then is the catalog entry ``layer.name``
pointed at that folder.  Readers by name therefore see the old or the new
version, never a mix, and a write stopped half-way leaves an unreferenced
folder that no reader ever sees.  Rewriting with the same schema repoints the
entry in one ``ALTER TABLE``; a schema change re-registers it.

Three schema modes decide what a write may do to an existing table:

``enforce``
    every frame column must exist in the table with the same type (missing
    ones are written as NULL); anything else raises :class:`SchemaMismatchError`
    and leaves the table as it was.
``merge``
    the schema becomes the old columns in their order followed by the new
    ones in frame order; old columns the frame lacks are NULL.
``replace``
    the table takes the frame's schema and rows.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
LAYERS = (BRONZE, SILVER, GOLD)
SCHEMA_MODES = ("enforce", "merge", "replace")


class SchemaMismatchError(ValueError):
    """A frame does not fit the stored table's schema under the chosen mode."""


@dataclass(frozen=True)
class Lakehouse:
    """Where layer tables are stored and how they are named in the catalog."""

    root: str
    file_format: str = "parquet"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    @staticmethod
    def qualified(layer: str, name: str) -> str:
        return f"{layer}.{name}"


def session_lakehouse(spark: SparkSession) -> Lakehouse:
    """A lakehouse below the session's warehouse directory (shared storage on a cluster)."""
    return Lakehouse(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/lakehouse")


def ensure_layers(spark: SparkSession, layers: tuple[str, ...] = LAYERS) -> None:
    """Create the layer namespaces if they are missing."""
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")


def read_table(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """Read the current version of a registered layer table by name.  Another session,
    such as that of a stream's batches, may have replaced the version known here."""
    table = Lakehouse.qualified(layer, name)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def _field_map(schema: T.StructType) -> dict[str, T.StructField]:
    return {f.name.lower(): f for f in schema.fields}


def _enforced(df: DataFrame, stored: T.StructType) -> DataFrame:
    fields = _field_map(stored)
    problems = []
    for f in df.schema.fields:
        target = fields.get(f.name.lower())
        if target is None:
            problems.append(f"column {f.name!r} is not in the table")
        elif target.dataType != f.dataType:
            problems.append(f"column {f.name!r} is {f.dataType.simpleString()}, "
                            f"the table has {target.dataType.simpleString()}")
    if problems:
        raise SchemaMismatchError("; ".join(problems))
    present = {f.name.lower(): f.name for f in df.schema.fields}
    return df.select(*[
        F.col(present[s.name.lower()]).alias(s.name) if s.name.lower() in present
        else F.lit(None).cast(s.dataType).alias(s.name)
        for s in stored.fields])


def _merged(df: DataFrame, stored: T.StructType) -> DataFrame:
    present = _field_map(df.schema)
    cols = []
    for s in stored.fields:
        f = present.get(s.name.lower())
        if f is None:
            cols.append(F.lit(None).cast(s.dataType).alias(s.name))
        elif f.dataType != s.dataType:
            raise SchemaMismatchError(f"column {s.name!r} is {f.dataType.simpleString()}, "
                                      f"the table has {s.dataType.simpleString()}")
        else:
            cols.append(F.col(f.name).alias(s.name))
    old = {s.name.lower() for s in stored.fields}
    cols += [F.col(f.name) for f in df.schema.fields if f.name.lower() not in old]
    return df.select(*cols)


def new_version(lake: Lakehouse, layer: str, name: str) -> str:
    """A fresh folder for the next files of a table."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{lake.location(layer, name)}/v{stamp}-{uuid.uuid4().hex[:8]}"


def publish(df: DataFrame, lake: Lakehouse, layer: str, name: str,
            schema_mode: str = "replace") -> DataFrame:
    """Overwrite the table ``layer.name`` with ``df`` under ``schema_mode`` and
    register it; returns the table as read back by name."""
    if schema_mode not in SCHEMA_MODES:
        raise ValueError(f"schema_mode must be one of {SCHEMA_MODES}")
    spark = df.sparkSession
    table = Lakehouse.qualified(layer, name)
    ensure_layers(spark, (layer,))
    exists = spark.catalog.tableExists(table)
    stored = spark.table(table).schema if exists else None
    if stored is not None and schema_mode == "enforce":
        df = _enforced(df, stored)
    elif stored is not None and schema_mode == "merge":
        df = _merged(df, stored)
    path = new_version(lake, layer, name)
    df.write.format(lake.file_format).mode("errorifexists").save(path)
    _register(spark, table, path, lake.file_format, stored, df.schema)
    return spark.table(table)


def _plain(path: str) -> str:
    """A path without its file system's name."""
    return "/" + re.sub(r"^[a-z0-9]+:", "", path).lstrip("/")


def stored_here(spark: SparkSession, lake: Lakehouse, layer: str, name: str) -> bool:
    """Whether the catalog has a table ``layer.name`` whose files lie in this lakehouse."""
    table = Lakehouse.qualified(layer, name)
    if not spark.catalog.tableExists(table):
        return False
    path = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first().data_type
    return _plain(path).startswith(_plain(lake.location(layer, name)) + "/")


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def _register(spark: SparkSession, table: str, path: str, file_format: str,
              stored: T.StructType | None, schema: T.StructType) -> None:
    if stored is not None and _same_schema(stored, schema):
        quoted = path.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        spark.catalog.createTable(table, path=path, source=file_format)
    spark.catalog.refreshTable(table)
