"""Toxicity scores by a linear classifier over character n-grams.

Each n-gram's feature is its naive Bayes log-count ratio: how much more often
toxic texts hold it than others.  Logistic regression on these features learns
which of them count.  A text has an n-gram or not; how often makes no difference,
so one insult in a long text weighs as much as in a short one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelake.llm.labelled import training_sample
from estatelake.llm.words import mix, text_slices
from estatelake.operators.lineage import cut_lineage


@dataclass(frozen=True)
class NgramSettings:
    """``rows``: most labelled documents to train on.  ``features``: n-grams kept, those
    that speak for a toxic text most surely (ratio times the root of the count).  ``least``: training texts that must hold one."""
    rows: int = 6_000
    sizes: tuple[int, ...] = (3, 4, 5)
    features: int = 5_000
    least: int = 5
    penalty: float = 1.0
    steps: int = 400


@dataclass
class NgramModel:
    """Sorted n-gram hashes with their weights (regression weight times log-count ratio)."""
    sizes: tuple[int, ...]
    bias: float
    hashes: np.ndarray
    weights: np.ndarray


def ngram_hashes(texts: pa.Array, sizes: tuple[int, ...], wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """The distinct n-grams of each text, lower-cased, as hashes; of ``wanted`` (sorted)
    ones only, if given, as indexes into it."""
    if wanted is not None:
        maybe = np.zeros(1 << 22, bool)
        maybe[wanted & np.uint64((1 << 22) - 1)] = True
    for _, data, offsets in text_slices(texts):
        characters = np.cumsum(np.concatenate([[0], (data & 0xC0) != 0x80]))[offsets]  # where each text begins
        codes = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
        upper = ((codes >= 65) & (codes <= 90)) | ((codes >= 0xC0) & (codes <= 0xDE) & (codes != 0xD7))
        codes = codes + (upper * np.uint64(32)).astype(np.uint64)
        places, found = [], []
        for size in sizes:
            if len(codes) < size:
                continue
            total = np.full(len(codes) - size + 1, size, np.uint64)
            for k in range(size):
                total *= np.uint64(0x100000001B3)
                total += codes[k:len(codes) - size + 1 + k]
            total *= np.uint64(0x9E3779B97F4A7C15)
            total ^= total >> np.uint64(32)
            place = np.arange(len(total))
            if wanted is not None:
                place = np.flatnonzero(maybe[total & np.uint64((1 << 22) - 1)])
                total = total[place]
                at = np.minimum(np.searchsorted(wanted, total), len(wanted) - 1)
                hit = wanted[at] == total
                place, total = place[hit], at[hit]
            inside = np.searchsorted(characters, place, "right") == np.searchsorted(characters, place + size - 1, "right")
            places.append(place[inside])
            found.append(total[inside])
        place, value = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (places, found))
        order = np.argsort(place, kind="stable")
        bounds = np.searchsorted(place[order], characters)
        for a, b in zip(bounds[:-1], bounds[1:]):
            yield np.unique(value[order[a:b]])


def _grams(sizes: tuple[int, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                lists = [x.view(np.int64) for x in ngram_hashes(part["text"], sizes)]
                yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64())), part["label"]], ["grams", "label"])
    return run


def train_toxicity(docs: DataFrame, labels: DataFrame, settings: NgramSettings = NgramSettings()) -> NgramModel:
    """A model for ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs``, from a sample of at
    most ``settings.rows`` documents.  With no or only one label in it all scores are the same."""
    sample = cut_lineage(training_sample(docs, labels, settings.rows).mapInArrow(_grams(settings.sizes), "grams array<long>, label int"))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0))).first()
    bias = float(np.log((toxic + 1) / (n - toxic + 1)))
    held = lambda count, of: (F.col(count) + 1) / (of + 2)
    ratio = F.log(held("toxic", toxic) / held("other", n - toxic))
    chosen = (sample.select(F.explode("grams").alias("gram"), "label").groupBy("gram")
              .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("other"))
              .where(F.col("toxic") + F.col("other") >= settings.least).select("gram", ratio.alias("ratio"), (ratio * F.sqrt(
                  F.col("toxic") + F.col("other"))).alias("certain"))
              .orderBy(F.desc("certain"), "gram").limit(settings.features).collect())
    if not chosen or toxic in (0, n):
        return NgramModel(settings.sizes, bias, np.zeros(1, np.uint64), np.zeros(1))
    hashes = np.array([r.gram for r in chosen], np.int64).view(np.uint64)
    order = np.argsort(hashes)
    hashes, ratios = hashes[order], np.array([r.ratio for r in chosen])[order]

    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = [np.flatnonzero(np.isin(hashes, x.values.to_numpy(zero_copy_only=False).view(np.uint64))) for x in batch["grams"]]
            yield pa.RecordBatch.from_arrays([pa.array(lists, pa.list_(pa.int64())), batch["label"]], ["features", "label"])

    rows = sample.mapInArrow(matrix, "features array<long>, label int").toArrow().to_pydict()
    order = sorted(range(len(rows["label"])), key=lambda i: (rows["features"][i], rows["label"][i]))
    features, target = [rows["features"][i] for i in order], np.array([rows["label"][i] for i in order], float)
    weights, bias = _regress(features, target, ratios, bias, settings)
    return NgramModel(settings.sizes, bias, hashes, weights * ratios)


def _regress(features: list[list[int]], target: np.ndarray, ratios: np.ndarray, bias: float,
             settings: NgramSettings) -> tuple[np.ndarray, float]:
    """Logistic regression by gradient steps with momentum; steps are as long as the
    features' largest row allows."""
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    column = np.fromiter((f for x in features for f in x), np.int64, len(row))
    size = ratios[column]
    weights, speed = np.zeros(len(ratios)), np.zeros(len(ratios))
    at, last = weights, weights
    rate = 4 / (np.bincount(row, size ** 2, len(target)).sum() / 10 + settings.penalty)
    for step in range(settings.steps):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(row, size * at[column], len(target)) + bias, -30, 30)))
        slope = np.bincount(column, size * (p - target)[row], len(ratios)) + settings.penalty * at
        bias -= 2 * float((p - target).mean())
        new = at - rate * slope
        at, last = new + step / (step + 3) * (new - last), new
    return last, bias


def score_toxicity(docs: DataFrame, model: NgramModel) -> DataFrame:
    """``docs`` with ``score`` added (replaced if there): how likely ``text`` has label 1.
    Null and empty texts get the score of a text without any known n-gram."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.array([model.weights[x].sum() for x in ngram_hashes(batch["text"], model.sizes, model.hashes)], float)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-np.clip(total + model.bias, -30, 30))))],
                                             [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))
