"""Iterative outlier trimming per group.

A round removes every value farther than z population standard deviations
from the mean of the group's kept values; rounds repeat until one removes
nothing.

Equal values are counted first, so rounds run over distinct values however
many rows a group has.  Removal only cuts values off the two ends of a group's
sorted values: the state of a group is one small row, and each round is one
aggregate, combined map-side, joined with the states that still change.  Sums
are exact whole numbers, so a value at exactly z deviations stays.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.operators.lineage import cut_lineage

# Rounds between reliable checkpoints of the per-group state.
RELIABLE_EVERY = 4
_STATE = ("_n", "_sum", "_squares", "_low", "_high")


def _state(counted: DataFrame, keys: list[str]) -> DataFrame:
    value, times = F.col("_value"), F.col("_times")
    whole = lambda c: F.sum(c.cast("decimal(38,0)")).cast("decimal(38,0)")
    return counted.groupBy(*keys).agg(
        F.sum(times).alias("_n"), whole(value * times).alias("_sum"), whole(value * value * times).alias("_squares"),
        F.min(value).alias("_low"), F.max(value).alias("_high"))


def _near(z: float) -> Column:
    """(n v - sum)^2 <= z^2 (n squares - sum^2), which is |v - mean| <= z sd without a division."""
    whole = lambda c: c.cast("decimal(38,0)")
    off = whole(F.col("_value") * F.col("_n")) - F.col("_sum")
    spread = whole(F.col("_squares") * F.col("_n")) - whole(F.col("_sum") * F.col("_sum"))
    top, bottom = Decimal(str(z)).as_integer_ratio()
    return whole(whole(off * off) * F.lit(bottom * bottom)) <= whole(spread * F.lit(top * top))


def trimmed_means(df: DataFrame, keys: Sequence[str], value: str, z: float = 3.0) -> DataFrame:
    """Per group: ``sales_count`` (all values), ``kept_count``, ``trimmed_mean``
    (mean of the kept values) and ``rounds`` (rounds that removed a value).
    ``value`` holds whole numbers; nulls are left out."""
    keys = list(keys)
    counted = cut_lineage(df.where(F.col(value).isNotNull())
                          .groupBy(*keys, F.col(value).cast("decimal(12,0)").alias("_value"))
                          .agg(F.count(F.lit(1)).cast("decimal(12,0)").alias("_times")))
    state = cut_lineage(_state(counted, keys).withColumns(
        {"_count": F.col("_n"), "_rounds": F.lit(0), "_active": F.lit(True)}))
    turn = 0
    while not state.where("_active").isEmpty():
        turn += 1
        inside = (counted.join(state.where("_active").select(*keys, *_STATE), keys)
                  .where(F.col("_value").between(F.col("_low"), F.col("_high")) & _near(z)))
        after = _state(inside.select(*keys, "_value", "_times"), keys).withColumnsRenamed({c: f"{c}_after" for c in _STATE})
        removed = F.coalesce(F.col("_n_after") < F.col("_n"), F.lit(False))
        previous, joined = state, state.join(after, keys, "left")
        state = joined.select(*keys, "_count", *[F.when(removed, F.col(f"{c}_after")).otherwise(F.col(c)).alias(c) for c in _STATE],
                              (F.col("_rounds") + removed.cast("int")).alias("_rounds"), removed.alias("_active"))
        state = cut_lineage(state) if turn % RELIABLE_EVERY == 0 else state.persist()
        state.count()
        previous.unpersist()
    return state.select(*keys, F.col("_count").cast("long").alias("sales_count"), F.col("_n").cast("long").alias("kept_count"),
                        (F.col("_sum").cast("double") / F.col("_n").cast("double")).alias("trimmed_mean"),
                        F.col("_rounds").cast("int").alias("rounds"))
