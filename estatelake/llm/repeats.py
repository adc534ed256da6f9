"""Stretches of a text that repeat themselves: the same words over and over.

A run is a stretch of words with a period: each word equals the one a period
before it.  A suffix array finds the last square (a piece said twice in a row)
of every run.  Suffixes that share exactly ``depth`` words are parted at one
place of the array; if two of them start ``depth`` words apart, a square begins
at the first.  Only the smaller side of each place is looked through.  Rotating
a square back word by word, as long as words agree, gives its run.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Texts are processed together up to this many words; a longer text is processed alone.
SLICE_WORDS = 1 << 18
# Suffixes looked through at once.
_TESTS = 1 << 21

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


@dataclass(frozen=True)
class Runs:
    """Runs by start, then period: first word, number of words, and period of each."""
    start: np.ndarray
    length: np.ndarray
    period: np.ndarray


def _suffix_array(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and the place of each.  Suffixes are sorted by twice as
    many words each time, those still tied only."""
    size = len(words)
    slots = np.arange(size)
    order, place = np.argsort(words, kind="stable"), np.empty(size, np.int64)
    keys, step = words[order], 0
    while len(slots):
        first = np.ones(len(slots), bool)
        first[1:] = keys[1:] != keys[:-1]
        place[order[slots]] = slots[np.maximum.accumulate(np.where(first, np.arange(len(slots)), 0))]
        slots = slots[~(first & np.append(first[1:], True))]
        step = 2 * step or 1
        tied = order[slots]
        # The last word of a text is like no other, so tied suffixes have a word ``step`` further on.
        keys = place[tied] * size + place[tied + step]
        by = np.argsort(keys, kind="stable")
        order[slots], keys = tied[by], keys[by]
    return order, place


def _agreement(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many words are equal from each of ``a`` and ``b`` on."""
    total, going, width = np.zeros(len(a), np.int64), np.arange(len(a)), 2
    while len(going):
        same = np.ones((len(going), width + 1), bool)
        reach = total[going][:, None] + np.arange(width)
        same[:, :width] = words.take(a[going][:, None] + reach, mode="clip") == words.take(b[going][:, None] + reach, mode="clip")
        same[:, width] = False
        equal = same.argmin(1)
        total[going] += equal
        going = going[equal == width]
        width *= 2
    return total


def _shared_words(words: np.ndarray, order: np.ndarray) -> np.ndarray:
    """How many words each suffix in ``order`` shares with the one before it."""
    before = np.zeros(len(words), np.int64)
    before[order[1:]] = order[:-1]
    # With equal words in front of both, the suffixes one word longer are neighbours too and share one word more.
    known = np.zeros(len(words), bool)
    known[1:] = (before[1:] > 0) & (words[:-1] == words[before[1:] - 1])
    fresh = np.flatnonzero(~known)
    shared = np.zeros(len(words), np.int64)
    fresh = fresh[fresh != order[0]]
    shared[fresh] = _agreement(words, fresh, before[fresh]) + fresh
    last = np.maximum.accumulate(np.where(known, 0, np.arange(len(words))))
    shared = shared[last] - np.arange(len(words))
    shared[order[0]] = 0
    return shared[order]


def _sides(depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each place, how far suffixes share ``depth`` words or more to its left and right;
    the first place has depth 0."""
    values = depth.tolist()
    left, right, open_places = [0] * len(values), [len(values)] * len(values), [0]
    for place in range(1, len(values)):
        value = values[place]
        while values[open_places[-1]] > value:
            right[open_places.pop()] = place
        left[place] = open_places[-1]
        open_places.append(place)
    return np.array(left, np.int64), np.array(right, np.int64)


def _last_squares(order: np.ndarray, place: np.ndarray, depth: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and period of squares that the next word does not continue, among the
    suffixes of one text, which have the places from ``low`` to ``high``."""
    left, right = _sides(depth[low:high])
    left, right, at = left + low, right + low, np.arange(low, high)
    some = np.flatnonzero(depth[low:high] > 0)
    some = some[at[some] > low]
    left, right, at = left[some], right[some], at[some]
    sizes = np.minimum(at - left, right - at)
    starts, periods = [], []
    for part in np.array_split(np.arange(len(at)), 1 + int(sizes.sum()) // _TESTS):
        small_left = at[part] - left[part] <= right[part] - at[part]
        begin = np.where(small_left, left[part], at[part])
        low_other, high_other = np.where(small_left, at[part], left[part]), np.where(small_left, right[part], at[part])
        node = np.repeat(np.arange(len(part)), sizes[part])
        offset = np.arange(len(node)) - np.repeat(np.cumsum(sizes[part]) - sizes[part], sizes[part])
        suffix, period = order[begin[node] + offset], depth[at[part]][node]
        for other, start in ((suffix + period, suffix), (suffix - period, suffix - period)):
            where = place.take(other, mode="clip")
            found = (where >= low_other[node]) & (where < high_other[node]) & (other >= 0) & (other < len(order))
            starts.append(start[found])
            periods.append(period[found])
    return np.concatenate(starts), np.concatenate(periods)


def _runs_of_squares(words: np.ndarray, start: np.ndarray, period: np.ndarray) -> Runs:
    """Rotate squares back to the starts of their runs; of squares with one end, a longer
    one that a shorter one's run consists of is no run of its own."""
    found, backwards, last = [], words[::-1], len(words) - 1
    end = start + 2 * period
    by = np.lexsort((period, end))
    end, period = end[by], period[by]
    while len(end):
        first = np.ones(len(end), bool)
        first[1:] = end[1:] != end[:-1]
        e, p = end[first], period[first]
        length = 2 * p + _agreement(backwards, last - (e - 2 * p - 1), last - (e - p - 1))
        found.append((e - length, length, p))
        group = np.cumsum(first) - 1
        rest = ~first & ((period % p[group] != 0) | (2 * period > length[group]))
        end, period = end[rest], period[rest]
    start, length, period = (np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64),) * 3
    by = np.lexsort((period, start))
    return Runs(start[by], length[by], period[by])


def find_runs(texts: list[list[bytes]], least: int) -> Runs:
    """Runs of at least ``least`` words in texts given as lists of words.  Their words are
    numbered through, with one place before each text and one at the end."""
    numbers = count()
    parts = [np.array([next(numbers)])]
    for text in texts:
        ids: defaultdict[bytes, int] = defaultdict(numbers.__next__)  # no text shares numbers with another
        parts += [np.fromiter(map(ids.__getitem__, text), np.int64, len(text)), np.array([next(numbers)])]
    words = np.concatenate(parts)
    order, place = _suffix_array(words)
    depth = _shared_words(words, order)
    bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    squares = [(np.empty(0, np.int64),) * 2]
    # Numbers grow from text to text, so the suffixes of a text lie together.
    for low, high in zip(bounds[:-1], bounds[1:] - 1):
        # A run's start and the word one period on share all words but a period's: half the run or more.
        if high > low and 2 * depth[low:high].max() >= least:
            squares.append(_last_squares(order, place, depth, low, high))
    runs = _runs_of_squares(words, *map(np.concatenate, zip(*squares)))
    long = runs.length >= least
    return Runs(runs.start[long], runs.length[long], runs.period[long])


def _slices(texts: pa.Array) -> Iterator[list[list[bytes]]]:
    part, size = [], 0
    for text in texts:
        part.append((text.as_py() or "").encode().split())
        size += len(part[-1])
        if size >= SLICE_WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def collapse_repeats(docs: DataFrame, least: int = 12) -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` for each row of ``docs``.

    ``runs`` has (start, length, period), in words, of every stretch of at least
    ``least`` words that repeats itself at least twice, with its smallest period and
    as long as it goes; by start, then period.  ``collapsed`` is the text with each
    run cut to its first period, its words joined by single spaces.  Words are what
    ASCII white space parts and differ in case.

    A null text is like an empty one: no runs, nothing left.  Rows that repeat an
    id, or have none, each keep a row of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in _slices(batch["text"]):
                found = find_runs(texts, least)
                first = np.cumsum([1, *(len(text) + 1 for text in texts)])
                edges = np.zeros(first[-1] + 1, np.int64)
                np.add.at(edges, found.start + found.period, 1)
                np.add.at(edges, found.start + found.length, -1)
                kept = np.cumsum(edges) == 0
                runs: list[list[dict]] = [[] for _ in texts]
                for at, start, length, period in zip((np.searchsorted(first, found.start, "right") - 1).tolist(),
                                                     found.start.tolist(), found.length.tolist(), found.period.tolist()):
                    runs[at].append({"start": start - int(first[at]), "length": length, "period": period})
                collapsed = [b" ".join(compress(text, kept[low:low + len(text)].tolist()) if some else text)
                             for text, some, low in zip(texts, runs, first.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(row, len(texts)), pa.array(runs, _RUNS), pa.array(collapsed, pa.binary()).cast(pa.string())],
                    ["doc_id", "runs", "collapsed"])
                row += len(texts)

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, runs array<struct<start:long,length:long,period:long>>, collapsed string")
