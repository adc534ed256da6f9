"""Column-name handling for landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


class DuplicateColumnError(ValueError):
    """Two header names are equal once sanitised."""


def sanitize_names(names: Sequence[str | None]) -> list[str]:
    """Column names for header cells: white space around a name goes, spaces inside
    become '_', and a blank cell is named after its position, ``_c0`` first.  Names
    that then differ at most in case are refused."""
    clean = []
    for position, cell in enumerate(names):
        words = (cell or "").strip()
        clean.append(words.replace(" ", "_") if words else f"_c{position}")
    repeated = [cell for cell, name in zip(names, clean) if [c.lower() for c in clean].count(name.lower()) > 1]
    if repeated:
        raise DuplicateColumnError(f"header cells {repeated} give equal column names")
    return clean


def sanitize_columns(df: DataFrame) -> DataFrame:
    """Rename every column of ``df`` with :func:`sanitize_names`."""
    return df.toDF(*sanitize_names(df.columns))


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Lower-case every column name."""
    return df.toDF(*[c.lower() for c in df.columns])


def suffix_repeated(names: Sequence[str | None]) -> list[str]:
    """Name header cells as Spark's CSV reader does: a blank name becomes
    ``_c<position>`` and each repeated name gets its zero-based position appended."""
    filled = [n if n else f"_c{i}" for i, n in enumerate(names)]
    lowered = [n.lower() for n in filled]
    return [f"{n}{i}" if lowered.count(n.lower()) > 1 else n for i, n in enumerate(filled)]
