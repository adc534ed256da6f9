"""Exact-copy handling.

Dropping copies is an aggregate on the copy key.  Spark combines copies
map-side before the shuffle, so even a row repeated across a third of the
table sends at most one row per map task to the reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROW_TOKEN = "_row_token"
ROW_KEYS = ("_row_key_a", "_row_key_b")


def drop_copies(df: DataFrame, copy_key: Sequence[str] | None = None) -> DataFrame:
    """Keep one row of each group of rows identical in every column.

    ``copy_key`` may name columns whose equality already implies that rows are
    copies (a source guarantee); the result is the same, but the shuffle key
    is narrower and Catalyst can prune the other columns from the scan.
    """
    return df.dropDuplicates(list(copy_key)) if copy_key else df.dropDuplicates()


def with_row_keys(df: DataFrame) -> DataFrame:
    """Add :data:`ROW_KEYS`, two hashes of each row's values in every column.  Rows with equal
    keys are copies; the keys are short enough to keep for all rows ever loaded."""
    # Hashing skips NULLs, so where they stand is hashed as well.
    values = [F.array(*[F.col(c).isNull() for c in df.columns]), *df.columns]
    return df.select("*", F.xxhash64(*values).alias(ROW_KEYS[0]), F.xxhash64(F.lit(1), *values).alias(ROW_KEYS[1]))


def mark_surviving_copy(df: DataFrame, copy_key: Sequence[str] | None = None,
                        flag: str = "_survivor") -> DataFrame:
    """Add a boolean ``flag``: true on exactly one row of each group of copies.

    Each row gets a token (unique and stable for a given scan), each copy group
    keeps its smallest token, and the tokens are matched back on the token
    itself.  Both shuffles are keyed by values that are unique or
    pre-aggregated, so a hot group of copies never lands in one task.
    """
    keys = list(copy_key) if copy_key else df.columns
    tokened = df.withColumn(ROW_TOKEN, F.monotonically_increasing_id())
    survivors = (tokened.groupBy(*keys).agg(F.min(ROW_TOKEN).alias(ROW_TOKEN))
                 .select(ROW_TOKEN, F.lit(True).alias(flag)))
    return (tokened.join(survivors, ROW_TOKEN, "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
            .drop(ROW_TOKEN))


def null_safe_match(left: DataFrame, right: DataFrame, left_cols: Sequence[str],
                    right_cols: Sequence[str]) -> Column:
    """Join condition equating the paired columns, NULL equal to NULL."""
    cond = None
    for a, b in zip(left_cols, right_cols):
        term = left[a].eqNullSafe(right[b])
        cond = term if cond is None else cond & term
    return cond


def leading_rows(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``order_by`` ascending, NULLs first, the other
    columns breaking ties.  Planned as a top-n: each task keeps its own n and
    one task merges them, so nothing is fully sorted."""
    others = [c for c in df.columns if c != order_by]
    ordering = [F.col(order_by).asc_nulls_first()] + [F.col(c).asc_nulls_first() for c in others]
    return df.orderBy(*ordering).limit(max(n, 0))


def match_rows(df: DataFrame, rows: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether the row equals (NULL-safely, on every
    column of ``rows``) one of ``rows``, a frame small enough to broadcast."""
    cols = rows.columns
    renamed = rows.toDF(*[f"_m{i}" for i in range(len(cols))]).withColumn(flag, F.lit(True))
    cond = null_safe_match(df, renamed, cols, [f"_m{i}" for i in range(len(cols))])
    joined = df.join(F.broadcast(renamed), cond, "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(renamed[flag], F.lit(False)).alias(flag))


def skip_leading(df: DataFrame, order_by: str, n: int) -> DataFrame:
    """Drop the first ``n`` rows by ``order_by`` ascending, NULLs first.

    Rows must be distinct.  The leading rows come from a top-n and are removed
    with a broadcast anti-join whose size is bounded by ``n``.  This avoids
    numbering the whole table in a single unpartitioned window.
    """
    if n <= 0:
        return df
    head = leading_rows(df, order_by, n)
    renamed = head.toDF(*[f"_m{i}" for i in range(len(head.columns))])
    cond = null_safe_match(df, renamed, df.columns, renamed.columns)
    return df.join(F.broadcast(renamed), cond, "left_anti")
