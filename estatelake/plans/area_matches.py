"""Partners for areas that found none between listings and sales.

Two names at most k edits apart share a piece: cut one into k + 1 pieces, and k
edits leave at least one of them whole, moved by at most k characters.  Areas are
joined on such pieces, so names are compared only where they can be close.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.functions.areas import UNKNOWN_BOROUGH
from estatelake.operators.lineage import cut_lineage
from estatelake.plans.areas import AREA, neighborhood_stats_keyed, property_stats_keyed, unmatched_areas

MAX_EDITS = 2
ANYWHERE = "*"


def suggest_area_matches(listings: DataFrame, sales: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """For each named area on one side only, the area of the other side that was probably meant.

    It lies in the same borough, ignoring case and surrounding spaces, and its name is at most
    ``max_edits`` single-character edits away.  The closest name wins, then the area with more rows, then
    the smaller name and borough.  An area in an unknown borough may belong to any borough but is never
    suggested.  Areas without a candidate stay, with NULLs.
    """
    # One row per area, stored once.  Within one plan Spark would clean all rows again for each use, and
    # cut the names into pieces row by row, before the rows are grouped.
    nstats, pstats = cut_lineage(neighborhood_stats_keyed(listings)), cut_lineage(property_stats_keyed(sales))
    place = F.lower(F.trim("borough"))
    unknown = place == UNKNOWN_BOROUGH.lower()
    seeking = (unmatched_areas(nstats, pstats).where("area_name is not null")
               .select("side", "area_name", "borough", F.when(unknown, ANYWHERE).otherwise(place).alias("_place"),
                       F.explode(_pieces("area_name", max_edits)).alias("_piece")))
    named = (nstats.select(F.lit("sales_only").alias("side"), F.col(AREA).alias("name"),
                           F.col("neighbourhood_group").alias("borough"), F.col("listing_count").alias("rows"))
             .unionByName(pstats.select(F.lit("listings_only").alias("side"), F.col(AREA).alias("name"),
                                        "borough_name", F.col("sales_count").alias("rows"))
                          .withColumnRenamed("borough_name", "borough"))
             .where(F.col("name").isNotNull() & ~unknown))
    offered = (named.select("side", "name", F.col("borough").alias("spelt"), "rows",
                            F.explode(F.array(place, F.lit(ANYWHERE))).alias("_place"),
                            F.array_distinct(_moved_pieces("name", max_edits)).alias("_pieces"))
               .withColumn("_piece", F.explode("_pieces")).drop("_pieces"))
    edits = F.levenshtein("area_name", "name", max_edits)  # -1 beyond the limit
    candidate = F.when(edits >= 0, F.struct(edits.alias("edits"), (-F.col("rows")).alias("rows"), "name", "spelt"))
    return (seeking.join(offered, ["side", "_place", "_piece"], "left")
            .groupBy("side", "area_name", "borough").agg(F.min(candidate).alias("_best"))
            .select("side", "area_name", "borough", F.col("_best.name").alias("suggested_name"),
                    F.col("_best.spelt").alias("suggested_borough"), F.col("_best.edits").alias("edits")))


def _piece(name: str, length: str, edits: int, moved: str) -> str:
    """SQL for the i-th piece of a name of ``length`` characters, read from ``name`` at a moved position."""
    start, end = (f"cast({i} * {length} div {edits + 1} as int)" for i in ("i", "(i + 1)"))
    return (f"named_struct('length', {length}, 'number', i, "
            f"'text', substring({name}, {start} + 1 + {moved}, {end} - {start}))")


def _pieces(name: str, edits: int) -> Column:
    return F.expr(f"transform(sequence(0, {edits}), i -> {_piece(name, f'char_length({name})', edits, '0')})")


def _moved_pieces(name: str, edits: int) -> Column:
    """The pieces that a name within reach could share with this one, for each length it may have."""
    lengths = f"sequence(greatest(char_length({name}) - {edits}, 0), char_length({name}) + {edits})"
    return F.expr(f"flatten(flatten(transform({lengths}, n -> transform(sequence(0, {edits}), i -> "
                  f"transform(sequence(-{edits}, {edits}), moved -> {_piece(name, 'n', edits, 'moved')})))))")
