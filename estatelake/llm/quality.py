"""Quality scores by gradient-boosted trees over statistics of a text.

Training bins every statistic once and grows trees from histograms of the
gradients.  The trees are complete and lie in flat arrays, so scoring moves all
rows of a batch one level down with a few numpy operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estatelake.llm.labelled import training_sample
from estatelake.llm.words import text_slices, word_hashes, word_spans

_BYTES = np.arange(256)
_CLASSES = {"upper": (65 <= _BYTES) & (_BYTES <= 90), "lower": (97 <= _BYTES) & (_BYTES <= 122),
            "digit": (48 <= _BYTES) & (_BYTES <= 57), "wide": _BYTES >= 192, "line": _BYTES == 10,
            "stop": np.isin(_BYTES, list(b".,;:'\"-")), "loud": np.isin(_BYTES, list(b"!?")),
            "sign": np.isin(_BYTES, list(b"#$%&*+/<=>@\\^_`{|}~()[]"))}
# Besides the shares of those characters.
_OTHERS = ("log_words", "word_length", "short_words", "long_words", "distinct_words", "top_word", "repeated_pairs")


@dataclass(frozen=True)
class TreeSettings:
    """``rows``: most labelled documents to train on."""
    rows: int = 20_000
    trees: int = 80
    depth: int = 4
    bins: int = 64
    rate: float = 0.15
    weight: float = 5.0  # added to each leaf's curvature, against leaves of few rows


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty or null text has zeros."""
    out = np.zeros((len(texts), len(_CLASSES) + len(_OTHERS)), np.float32)
    for row, data, offsets in text_slices(texts):
        size = np.maximum(np.diff(offsets), 1)
        for k, members in enumerate(_CLASSES.values()):
            out[row:row + len(size), k] = np.diff(np.searchsorted(np.flatnonzero(members[data]), offsets)) / size
        starts, ends, first = word_spans(data, offsets)
        words, lengths = word_hashes(data, starts, ends), ends - starts
        for i, (a, b) in enumerate(zip(first[:-1], first[1:])):
            if a == b:
                continue
            own, n = lengths[a:b], b - a
            _, counts = np.unique(words[a:b], return_counts=True)
            pairs = words[a:b - 1] * np.uint64(3) + words[a + 1:b]
            out[row + i, len(_CLASSES):] = (np.log1p(n), own.mean(), (own <= 2).mean(), (own > 15).mean(), len(counts) / n,
                                            counts.max() / n, 1 - len(np.unique(pairs)) / max(n - 1, 1))
    return out


@dataclass
class BoostedTrees:
    """Complete trees, one a row: ``feature`` and ``limit`` of the inner nodes, root first
    and children of node i at 2i + 1 (up to the limit) and 2i + 2; ``value`` of the leaves."""
    base: float
    feature: np.ndarray
    limit: np.ndarray
    value: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1."""
        total, every = np.full(len(rows), self.base), np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, value in zip(self.feature, self.limit, self.value):
            node = np.zeros(len(rows), np.int64)
            while inner and node[:1] < inner:  # all rows are on one level
                node = 2 * node + 1 + (rows[every, feature[node]] > limit[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-total))


def train_trees(rows: np.ndarray, labels: np.ndarray, settings: TreeSettings) -> BoostedTrees:
    """Boosted trees for the log-odds of label 1.  Without rows all scores are a half;
    with one label only they are near that label."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    base = float(np.log(share / (1 - share)))
    inner, width = 2 ** settings.depth - 1, rows.shape[1]
    feature = np.zeros((settings.trees, inner), np.int64)
    limit = np.full((settings.trees, inner), np.inf)
    value = np.zeros((settings.trees, inner + 1))
    if len(np.unique(labels)) < 2:
        return BoostedTrees(base, feature, limit, value)
    edges = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, settings.bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(e, rows[:, f], "left") for f, e in enumerate(edges)], 1)
    offset, total = np.arange(width) * settings.bins, np.full(len(rows), base)
    for t in range(settings.trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, node = labels - p, p * (1 - p), np.zeros(len(rows), np.int64)
        for level in range(settings.depth):
            first, nodes = 2 ** level - 1, 2 ** level
            at = ((node - first)[:, None] * width * settings.bins + offset + binned).ravel()
            shape = nodes, width, settings.bins
            left = [np.bincount(at, np.repeat(x, width), nodes * width * settings.bins).reshape(shape).cumsum(2) for x in (slope, curve)]
            (g, h), (all_g, all_h) = left, (x[:, :, -1:] for x in left)
            gain = g ** 2 / (h + settings.weight) + (all_g - g) ** 2 / (all_h - h + settings.weight)
            best = gain.reshape(nodes, -1).argmax(1)
            for k, (f, b) in enumerate(zip(best // settings.bins, best % settings.bins)):
                feature[t, first + k] = f
                limit[t, first + k] = edges[f][b] if b < len(edges[f]) else np.inf
            node = 2 * node + 1 + (rows[np.arange(len(rows)), feature[t, node]] > limit[t, node])
        leaf = node - inner
        value[t] = settings.rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + settings.weight)
        total += value[t, leaf]
    return BoostedTrees(base, feature, limit, value)


def _sample_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = text_statistics(batch["text"]).astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(list(rows), pa.list_(pa.float64())), batch["label"]], ["row", "label"])


def train_quality(docs: DataFrame, labels: DataFrame, settings: TreeSettings = TreeSettings()) -> BoostedTrees:
    """Trees for ``labels`` (``doc_id``, ``label`` 0 or 1) of ``docs``, from a sample of at
    most ``settings.rows`` documents, whose statistics alone reach the driver."""
    sample = training_sample(docs, labels, settings.rows).mapInArrow(_sample_statistics, "row array<double>, label int").collect()
    sample.sort()
    rows = np.array([r.row for r in sample], np.float32).reshape(len(sample), len(_CLASSES) + len(_OTHERS))
    return train_trees(rows, np.array([r.label for r in sample], float), settings)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """``docs`` with ``score`` added (replaced if there): how likely ``text`` has label 1.
    Null and empty texts are scored like any other."""
    docs = docs.drop("score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(model.score(text_statistics(batch["text"])))],
                                             [*batch.schema.names, "score"])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField("score", T.DoubleType())]))
