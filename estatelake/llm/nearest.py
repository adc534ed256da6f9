"""Exact nearest vectors by pivot-table elimination.

The score of two vectors is the inner product of their components, each turned
into the whole number floor(256 x).  One more coordinate gives all candidates
the length of the longest and makes a higher score a smaller distance.  Every
vector's distances to a set of pivots are computed once.  By the triangle
inequality their differences bound the distance of a query and a candidate from
below, so a query takes candidates in the order of the best bound and stops when
no later one can reach its k-th score.

Queries and candidates are dealt into blocks; every pair of blocks is one small
task, and the best of each task meet in a final ranking.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIVOTS = 48
QUERY_BLOCK, CANDIDATE_BLOCK = 2048, 4096
_STEP = 256  # candidates evaluated at a time
_RESULT = "query_id long, vec_id long, score long"


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    rows = column.combine_chunks()
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.sqrt(np.maximum(longest - (vectors ** 2).sum(axis=1), 0))


def _search(pivots: dict[int, np.ndarray], longest: dict[int, float], k: int):
    """Group function: the ``k`` best candidates of a block for each query of a block."""
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(candidates):
            q, c = _matrix(queries["whole"]), _matrix(candidates["whole"])
            size, ids = q.shape[1], candidates["vec_id"].to_numpy()
            top, p = longest[size], pivots[size]
            p_lift, c_lift = _lifted(p, top), _lifted(c, top)
            squares = lambda v, lift: ((v ** 2).sum(1) + lift ** 2)[:, None] + (p ** 2).sum(1) + p_lift ** 2 \
                - 2 * (v @ p.T + lift[:, None] * p_lift)
            table = np.sqrt(np.maximum(squares(c, c_lift), 0))  # the pivot table
            q_table = np.sqrt(np.maximum(squares(q, np.zeros(len(q))), 0))
            for query, own, far in zip(q, queries["vec_id"].to_numpy(), q_table):
                bound = np.abs(table[:, 0] - far[0])
                for j in range(1, len(far)):
                    np.maximum(bound, np.abs(table[:, j] - far[j]), out=bound)
                # No score exceeds this; one is added for rounding.
                most = ((query ** 2).sum() + top - bound ** 2) / 2 + 1
                order = np.argsort(-most)
                scores, who = np.empty(0), np.empty(0, np.int64)
                for at in range(0, len(order), _STEP):
                    if len(who) == k and most[order[at]] < scores[-1]:
                        break
                    near = order[at:at + _STEP]
                    near = near[ids[near] != own]
                    scores, who = np.concatenate([scores, c[near] @ query]), np.concatenate([who, ids[near]])
                    best = np.lexsort((who, -scores))[:k]
                    scores, who = scores[best], who[best]
                found.append((np.full(len(who), own), who, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [np.empty(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(pa.array, columns))))
    return run


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``whole`` (floor(256 x) of each component) of the usable rows:
    those with an id and at least one component, all of them finite numbers."""
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & usable)
            .select(F.col("vec_id").cast("long").alias("vec_id"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("whole")))


def nearest_vectors(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best rows of ``vectors`` for every row of ``queries`` (both ``vec_id``,
    ``embedding``): ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.

    Equal scores go to the smaller ``vec_id``.  A query never finds rows of its
    own id, and finds fewer rows if there are fewer.  Null vectors and those with
    a null, NaN or infinite component take no part; vectors of another length
    than the query's aren't compared with it.  Rows repeated exactly count once.
    """
    queries, vectors = whole_vectors(queries).distinct(), whole_vectors(vectors).distinct()
    size = F.size("whole")
    length = F.aggregate("whole", F.lit(0.0), lambda s, x: s + x * x)
    shape = vectors.groupBy(size.alias("size")).agg(F.count("*").alias("n"), F.max(length).alias("longest")).collect()
    order = F.xxhash64("vec_id", "whole")
    # One pivot from each of PIVOTS even shares of the vectors.
    drawn = (vectors.groupBy(size.alias("size"), F.pmod(order, F.lit(PIVOTS)).alias("share"))
             .agg(F.min_by("whole", order).alias("whole")).collect())
    pivots: dict[int, list] = {}
    for row in drawn:
        pivots.setdefault(row["size"], []).append(row.whole)
    blocks = ceil(sum(r.n for r in shape) / CANDIDATE_BLOCK) or 1
    query_blocks = ceil(queries.count() / QUERY_BLOCK) or 1
    dealt = lambda frame, own, n, other, m: frame.select(
        "*", size.alias("size"), F.pmod(F.xxhash64("vec_id", "whole"), F.lit(n)).cast("int").alias(own),
        F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other))
    keys = ["size", "query_block", "block"]
    found = (dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(keys)
             .cogroup(dealt(vectors, "block", blocks, "query_block", query_blocks).groupBy(keys))
             .applyInArrow(_search({n: np.array(x) for n, x in pivots.items()}, {r["size"]: r.longest for r in shape}, k), _RESULT))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.distinct().select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)
