"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.operators.lineage import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of
    ``links`` (``a``, ``b``; any order, repeats and self-links allowed, rows with
    a null left out).

    Alternates the large-star and small-star steps: each replaces a node's links
    by links to its smallest neighbour, so that every component turns into a
    star around its smallest node after a logarithmic number of rounds.  Each
    step is one aggregate and one join on the node; a node with very many links
    meets only its one minimum there, which adaptive execution can split.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = cut_lineage(links.where("high > low").distinct())
    while not _all_stars(links):
        links = cut_lineage(_small_star(_large_star(links)))
    return _pairs(links, "node", "component", ("high", "low"), ("low", "low")).distinct()


def _pairs(links: DataFrame, one: str, other: str, *ends: tuple[str, str]) -> DataFrame:
    """A row (``one``, ``other``) for each pair of columns or expressions in ``ends``, from one pass over ``links``."""
    rows = F.array(*[F.struct(F.expr(a).alias(one), F.expr(b).alias(other)) for a, b in ends])
    return links.select(F.explode(rows).alias("row")).select("row.*")


def _all_stars(links: DataFrame) -> bool:
    """Whether every node is either a centre or linked to a single smaller node."""
    ends = _pairs(links, "node", "up", ("high", "1"), ("low", "0"))
    return (ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("least"))
            .where("up > 1 or up > least").isEmpty())


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    least = (_pairs(links, "node", "other", ("high", "low"), ("low", "high"))
             .groupBy("node").agg(F.min("other").alias("least")))
    return (links.select(F.col("low").alias("node"), "high").join(least, "node")
            .select("high", F.least("node", "least").alias("low")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of those."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    return (_pairs(links.join(least, "high"), "high", "low", ("high", "least"), ("low", "least"))
            .where("high > low").distinct())
