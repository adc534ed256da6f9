"""CSV landing files.

Options keep every value as written: white space is not trimmed, quoted
fields may span lines, quotes are escaped by doubling, and timestamps carry
microseconds.  A quoted multi-line field makes a file unsplittable, so
parallelism comes from landing many files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estatelake.operators.columns import sanitize_names

CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             **options: str) -> DataFrame:
    """Read CSV files with a header.  With ``schema`` the header must name its
    columns; without one, types are inferred (an extra pass over the data)."""
    reader = spark.read.options(**{**CSV_OPTIONS, **options})
    if schema is not None:
        reader = reader.schema(schema).option("enforceSchema", "false")
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)


def header_cells(spark: SparkSession, path: str, **options: str) -> list[str | None]:
    """The cells of the first file's header as written; a blank one is null."""
    first = spark.read.options(**{**CSV_OPTIONS, **options, "header": "false"}).csv(path).first()
    return list(first) if first else []


def read_csv_sanitized(spark: SparkSession, path: str, types: T.StructType,
                       **options: str) -> DataFrame:
    """Read CSV files whose header names are sanitised (trimmed, spaces made
    '_'); repeated names raise :class:`DuplicateColumnError`.  Each column
    takes the type of the ``types`` field with the same name, ignoring case,
    and unknown columns stay text.

    All files must have the first one's header, and every value must fit its
    column's type: a file with other or reordered columns or a value that doesn't
    parse stops the read, so no value is stored under a wrong name or lost.
    """
    cells = header_cells(spark, path, **options)
    clean = sanitize_names(cells)
    lookup = {f.name.lower(): f.dataType for f in types.fields}
    schema = T.StructType([T.StructField(cell or "", lookup.get(name.lower(), T.StringType()))
                           for cell, name in zip(cells, clean)])
    df = (spark.read.options(**{**CSV_OPTIONS, "mode": "FAILFAST", **options}).schema(schema)
          .option("enforceSchema", "false").csv(path))
    return df.toDF(*clean)
