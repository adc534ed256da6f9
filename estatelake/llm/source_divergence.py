"""How the sources of each language differ in the words they use.

Every source gets a smoothed share for each term that enough documents of its
language use.  Two sources differ by the sum, over all terms, of the squared
difference of their shares over the sum of both.  A source's own terms are those
it uses more than the whole language does.

To find the highest of those, partitions keep the terms of each source that
fewer than k others dominate: others with a count in the source at least as high,
one in the language at most as high, and an earlier name.  Whatever the totals
are, k such terms rank ahead.  What the partitions keep is merged the same way and
then ranked exactly, so the vocabulary is never sorted by source.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelake.operators.lineage import cut_lineage

SCALE = 1_000_000_000
# A task hands on its counts, or the terms it keeps, when it holds this many.
HELD_TERMS = 1_000_000
# Shares (of a term in a source) that one task computes at once.
BLOCK_SHARES = 250_000

# Terms are runs of letters: of ASCII only those, with A-Z as a-z; all other characters count as letters.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


@dataclass(frozen=True)
class AuditSettings:
    """``least_documents``: documents of a language that a term needs.  ``top``: terms listed per source."""
    least_documents: int = 10
    top: int = 10


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: defaultdict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def result() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, documents) in counts.items():
            terms = pa.array(uses.keys(), pa.binary()).cast(pa.string())
            size = len(terms)
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(pa.scalar(lang, pa.string()), size), pa.repeat(pa.scalar(source, pa.string()), size), terms,
                 pa.array(uses.values(), pa.int64()), pa.array(map(documents.__getitem__, uses), pa.int64())],
                ["lang", "source", "term", "uses", "documents"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), batch["text"]):
            terms = text.as_py().encode().translate(_LETTERS).split()
            uses, documents = counts[lang, source]
            uses.update(terms)
            documents.update(set(terms))
        if sum(len(uses) for uses, _ in counts.values()) > HELD_TERMS:
            yield from result()
    yield from result()


def term_counts(docs: DataFrame, least_documents: int) -> DataFrame:
    """Terms in at least ``least_documents`` documents of their ``lang``: ``term``, ``uses`` in
    the language, and ``held``, an array of (source, uses)."""
    return (docs.mapInArrow(_count_terms, "lang string, source string, term string, uses long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"))
            .groupBy("lang", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents"),
                                         F.collect_list(F.struct("source", "uses")).alias("held"))
            .where(F.col("documents") >= least_documents).drop("documents"))


def undominated(terms: pd.DataFrame, k: int) -> pd.DataFrame:
    """The rows that fewer than ``k`` others of their ``lang`` and ``source`` dominate: with
    ``uses`` at least as high, ``lang_uses`` at most as high, and an earlier ``term``."""
    terms = terms.sort_values(["lang", "source", "uses", "lang_uses", "term"], ascending=[True, True, False, True, True], ignore_index=True)
    terms = terms[terms.groupby(["lang", "source", "uses", "lang_uses"]).cumcount() < k]
    kept = []
    for _, group in terms.groupby(["lang", "source"]):
        # All that dominate a term stand before it, and k of them are kept if there are as many.
        lang_uses, name = group["lang_uses"].to_numpy(), group["term"].rank(method="first").to_numpy()
        band = np.empty(0, np.int64)
        for start in range(0, len(group), 256):
            block = np.arange(start, min(start + 256, len(group)))
            known = np.concatenate([band, block])
            ahead = ((known[:, None] < block) & (lang_uses[known][:, None] <= lang_uses[block]) & (name[known][:, None] < name[block]))
            band = np.concatenate([band, block[ahead.sum(0) < k]])
        kept.append(group.iloc[band])
    return pd.concat(kept) if kept else terms


def _bands(k: int):
    """Tasks that keep the undominated terms of all their rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch.to_pandas())
            size += len(batch)
            if size > HELD_TERMS:
                held = [undominated(pd.concat(held), k)]
                size = len(held[0])
                if size > HELD_TERMS // 2:  # very many sources
                    yield pa.RecordBatch.from_pandas(held.pop(), batch.schema, preserve_index=False)
                    size = 0
        if held:
            yield pa.RecordBatch.from_pandas(undominated(pd.concat(held), k), batch.schema, preserve_index=False)
    return run


def _shares(uses: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """1 + floor(SCALE * (uses + 2) / whole), in two steps that stay exact up to 2.8e14 words."""
    high, rest = np.divmod((uses + 2) * (SCALE // 32_000), whole)
    return 1 + high * 32_000 + rest * 32_000 // whole


def _block_distances(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """What some terms of a language add to the distance between every two of its sources."""
    names, total, kinds = sources["source"].combine_chunks(), sources["total"].to_numpy(), sources["terms"].to_numpy()
    held = terms["held"].combine_chunks()
    uses = np.zeros((len(terms), len(names)), np.int64)
    row = np.repeat(np.arange(len(terms)), held.value_lengths().to_numpy(zero_copy_only=False))
    flat = held.flatten()
    uses[row, pc.index_in(flat.field("source"), names).to_numpy(zero_copy_only=False)] = flat.field("uses").to_numpy()
    share = _shares(uses, np.maximum(total + 2 * kinds, 1))
    value = np.zeros((len(names), len(names)), np.int64)
    for i in range(len(names)):
        own = share[:, i:i + 1]
        value[i] = ((share - own) ** 2 // (share + own)).sum(0)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    return pa.table({"lang": pa.repeat(sources["lang"][0], len(one)), "source": names.take(pa.array(one)),
                     "item": names.take(pa.array(other)), "value": value[one, other]})


def source_distances(terms: DataFrame, sources: DataFrame, blocks: int) -> DataFrame:
    """``value``, the distance of each ``source`` to each other one (``item``) of its ``lang``."""
    left = terms.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    right = sources.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return (left.groupBy("lang", "block").cogroup(right.groupBy("lang", "block"))
            .applyInArrow(_block_distances, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def own_terms(terms: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms that each ``source`` uses more than its ``lang`` does, by ``value``."""
    rows = "lang string, source string, term string, uses long, lang_uses long"
    held = terms.select("lang", F.col("uses").alias("lang_uses"), "term", F.inline("held")).select("lang", "source", "term", "uses", "lang_uses")
    bands = held.mapInArrow(_bands(top), rows).repartition("lang", "source").mapInArrow(_bands(top), rows)
    share = lambda uses, total: F.expr(f"1 + ({SCALE}BD * ({uses} + 2)) div ({total} + 2 * terms)")
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return (bands.join(sources, ["lang", "source"])
            .withColumn("p", share("uses", "total")).withColumn("q", share("lang_uses", "lang_total")).where("p > q")
            .select("lang", "source", F.col("term").alias("item"), F.expr("(p - q) * (p - q) div (p + q)").alias("value"))
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top))


def audit_sources(docs: DataFrame, settings: AuditSettings = AuditSettings()) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` for the sources of ``docs``
    (``text``, ``lang``, ``source``; other columns are ignored, a null counts as an empty string).

    Part ``pair`` has every other source of the language as ``item``, the most
    different first; ``value`` is 0 if the language has no term in enough documents.
    Part ``term`` has the ``top`` terms that set the source apart, if it has any.  Equal
    values rank by item.  Repeated rows count as documents of their own.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms = cut_lineage(term_counts(docs, settings.least_documents))
    langs = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total"))
    used = terms.select("lang", F.inline("held")).groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    sources = cut_lineage(docs.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
                          .join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"]))
    shares = sources.groupBy("lang").agg(F.sum("terms").alias("shares")).agg(F.max("shares")).first()[0] or 0
    distances = source_distances(terms, sources, 1 + shares // BLOCK_SHARES)
    furthest = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = distances.withColumn("rank", F.row_number().over(furthest))
    return (pairs.withColumn("part", F.lit("pair")).unionByName(own_terms(terms, sources, settings.top).withColumn("part", F.lit("term")))
            .select("lang", "source", "part", "item", "value", "rank"))
