"""Traces of benchmark items in training documents.

A copy is found by aligning an item's words with a document's (Smith-Waterman),
so copies with words changed, added or left out score nearly as high as exact ones.

Which documents to align follows from the score asked for.  Each change in a copy
breaks one run of common words and costs one point, so a copy with ``least``
points has at least ``least - 1`` of the item's word pairs, however it was
edited.  Hence it has some pairs of any selection that leaves out fewer than that;
the pairs rarest in the documents are selected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.words import gram_hashes, text_slices, word_hashes, word_spans


@dataclass(frozen=True)
class LeakSettings:
    """``score``: least alignment score, where an exact copy of the whole item has 1.
    ``words``: least score in words (two or more), since a few common words in a row resemble short
    items by chance.  ``seeds``: selected word pairs that a document must have close
    together before texts are aligned; the selection grows with it, so it changes the
    effort but not the result.  ``items_at_once``: items sent to the tasks together;
    more items take more passes over the documents."""
    score: float = 0.5
    words: int = 4
    seeds: int = 3
    items_at_once: int = 20_000

    def least(self, length: int) -> int:
        """Least score in words of a copy of an item with ``length`` words."""
        return max(self.words, ceil(self.score * length))


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment of two word sequences: score (1 for a match, -1 for a
    change, an addition or an omission) and the position in ``text`` where it ends."""
    steps = np.arange(len(text) + 1, dtype=np.int32)
    row, best, end = np.zeros(len(text) + 1, np.int32), 0, 0
    for word in item:
        new = np.maximum(row - 1, 0)
        np.maximum(new[1:], row[:-1] + np.where(text == word, 1, -1), out=new[1:])
        row = np.maximum.accumulate(new + steps) - steps  # words added to the text
        if row.max() > best:
            best, end = int(row.max()), int(row.argmax())
    return best, end


def _words(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Word hashes and hashes of the word pairs of each text."""
    for _, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        grams = gram_hashes(words, 2)
        for a, b in zip(first[:-1], first[1:]):
            yield words[a:b], grams[a:max(a, b - 1)]


class _Wanted:
    """A set of hashes, quick to tell that a value is not in it."""

    def __init__(self, hashes: np.ndarray):
        self.sorted = np.sort(hashes)
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[hashes & np.uint64(0xFFFFF)] = True

    def places(self, grams: np.ndarray) -> np.ndarray:
        """Positions of ``grams`` that hold a wanted value."""
        some = np.flatnonzero(self.maybe[grams & np.uint64(0xFFFFF)])
        at = np.minimum(np.searchsorted(self.sorted, grams[some]), len(self.sorted) - 1)
        return some[self.sorted[at] == grams[some]]


def _frequencies(wanted: np.ndarray):
    """Tasks that count the documents holding each wanted pair: one row a pair and task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Wanted(wanted), np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, grams in _words(batch["text"]):
                total[np.searchsorted(known.sorted, np.unique(grams[known.places(grams)]))] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(known.sorted[some].view(np.int64)), pa.array(total[some])], ["gram", "n"])
    return run


def _seeds(items: list[tuple], counts: dict[int, int], settings: LeakSettings) -> tuple[np.ndarray, np.ndarray]:
    """The selected pairs in order, and the item each is selected for."""
    pairs, owners = [], []
    for i, (_, words, grams) in enumerate(items):
        rare = np.argsort([counts.get(int(g), 0) for g in grams], kind="stable")
        least = settings.least(len(words))
        chosen = np.unique(grams[rare[:len(words) - least + min(settings.seeds, least - 1)]])
        pairs.append(chosen)
        owners.append(np.full(len(chosen), i))
    pairs, owners = np.concatenate(pairs), np.concatenate(owners)
    order = np.argsort(pairs, kind="stable")
    return pairs[order], owners[order]


def _search(items: list[tuple], seeds: tuple[np.ndarray, np.ndarray], settings: LeakSettings):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, owners = seeds
        known = _Wanted(pairs)
        for batch in batches:
            found = []
            for row, (words, grams) in enumerate(_words(batch["text"])):
                places = known.places(grams)
                first = np.searchsorted(pairs, grams[places])
                times = np.searchsorted(pairs, grams[places], "right") - first
                owner = owners[np.repeat(first - np.cumsum(times) + times, times) + np.arange(times.sum())]
                order = np.argsort(owner, kind="stable")
                owner, places = owner[order], np.repeat(places, times)[order]
                some, starts, sizes = np.unique(owner, return_index=True, return_counts=True)
                for item, start, size in zip(some, starts, sizes):
                    if size < min(settings.seeds, settings.least(len(items[item][1])) - 1):
                        continue
                    score, end = _best_copy(items[item], words, grams, places[start:start + size], settings)
                    if score:
                        found.append((row, items[item][0], score / len(items[item][1]), end))
            rows, ids, scores, ends = zip(*found) if found else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].take(pa.array(rows, pa.int64())), pa.array(ids, pa.int64()), pa.array(scores, pa.float64()),
                 pa.array(ends, pa.int64())], ["doc_id", "item_id", "score", "end_word"])
    return run


def _best_copy(item: tuple, words: np.ndarray, grams: np.ndarray, places: np.ndarray, settings: LeakSettings) -> tuple[int, int]:
    """Score in words and end of the best copy of an item in a text that has selected pairs
    at ``places``; 0 if there is none."""
    _, own, pairs = item
    least, best = settings.least(len(own)), (0, 0)
    span = 2 * len(own) - least  # a copy's words at most, with as many added as the score allows
    need = min(settings.seeds, least - 1)
    close = np.flatnonzero(places[need - 1:] - places[:len(places) - need + 1] < span)
    if not len(close):
        return best
    for part in np.split(close, np.flatnonzero(np.diff(places[close]) > span) + 1):
        low, high = max(0, places[part[0]] - span), places[part[-1]] + span + 1
        if np.isin(grams[low:high], pairs).sum() >= least - 1:
            score, end = align(own, words[low:high])
            if score >= least:
                best = max(best, (score, int(low) + end))
    return best


def find_leaks(docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` and ``end_word`` (where the copy ends) for each row of
    ``docs`` (``doc_id``, ``text``) and item of ``benchmark`` (``item_id``, ``text``) it holds.

    Null and empty texts hold nothing and are in nothing; so are items of fewer than
    five words, which common phrases resemble by chance.  Repeated rows give repeated
    results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    benchmark = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    parts = -(-benchmark.count() // settings.items_at_once)
    found = docs.sparkSession.createDataFrame([], "doc_id long, item_id long, score double, end_word long")
    for part in range(parts):
        # A part holds about items_at_once items, so it fits the driver and every task.
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).distinct().collect()
        words = _words(pa.array([r.text for r in rows], pa.large_string()))
        items = [(r.item_id, w, g) for r, (w, g) in zip(rows, words) if len(w) > settings.words]
        if not items:
            continue
        wanted = np.unique(np.concatenate([g for _, _, g in items]))
        counted = (docs.select("text").mapInArrow(_frequencies(wanted), "gram long, n long")
                   .groupBy("gram").agg(F.sum("n").alias("n")).collect())
        counts = {r.gram % 2 ** 64: r.n for r in counted}
        found = found.union(docs.mapInArrow(_search(items, _seeds(items, counts, settings), settings),
                                            "doc_id long, item_id long, score double, end_word long"))
    return found
