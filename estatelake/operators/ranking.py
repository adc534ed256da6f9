"""Top-n and per-group ranking with deterministic tie-breaks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _tie_break(df: DataFrame, used: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in df.columns if c not in used]


def top_n(df: DataFrame, by_desc: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the largest ``by_desc`` values, in that order.

    Remaining ties are broken by every other column ascending, NULLs first, so
    the cut is deterministic.  Spark plans this as TakeOrderedAndProject: each
    task keeps its own best n and one task merges them; nothing is fully sorted.
    """
    order = [F.col(c).desc_nulls_last() for c in by_desc] + _tie_break(df, by_desc)
    return df.orderBy(*order).limit(n)


def bottom_n(df: DataFrame, by_asc: Sequence[str], n: int) -> DataFrame:
    """The ``n`` rows with the smallest ``by_asc`` values, other columns as tie-break."""
    order = [F.col(c).asc_nulls_first() for c in by_asc] + _tie_break(df, by_asc)
    return df.orderBy(*order).limit(n)


def ordered(df: DataFrame, by_desc: Sequence[str]) -> DataFrame:
    """All rows sorted by ``by_desc`` descending, other columns ascending."""
    order = [F.col(c).desc_nulls_last() for c in by_desc] + _tie_break(df, by_desc)
    return df.orderBy(*order)


def rank_within(df: DataFrame, partition_by: Sequence[str | Column], score: str,
                k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``score`` descending.

    Ties share a rank and skip the next (1, 1, 3), so a group can keep more
    than k rows.  The rank filter sits directly on the window, so Spark inserts
    a partial WindowGroupLimit before the shuffle: each task forwards only its
    top-ranked rows per group, which keeps a hot group from flooding one task.
    """
    w = Window.partitionBy(*partition_by).orderBy(F.col(score).desc_nulls_last())
    return df.withColumn(rank_col, F.rank().over(w)).filter(F.col(rank_col) <= k)
