"""Repeated stretches against all periods of all stretches."""

from __future__ import annotations

import random

from estatelake.llm.queries import repeated_stretches
from estatelake.llm.repeats import collapse_repeats

ODD = [None, "", " \n\t ", "a", "word " * 40_000, "x y " * 13, "Aa aA " * 6, ("one two three " * 9 + "end ") * 3]


def _plain(words, least=12):
    """Every stretch with a period that no neighbouring word continues, by trying all periods."""
    runs, size = [], len(words)
    for period in range(1, size // 2 + 1):
        start = 0
        while start + period < size:
            end = start
            while end + period < size and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            stretch = words[start:start + length]
            if end > start and length >= max(least, 2 * period) and not any(
                    stretch[p:] == stretch[:-p] for p in range(1, period)):
                runs.append((start, length, period))
            start = max(end, start + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _texts(rng):
    for _ in range(150):
        words = rng.choices("abcdefgh"[:rng.choice([1, 2, 3, 8])], k=rng.randint(1, 70))
        start, period = rng.randrange(len(words)), rng.randint(1, 9)
        if rng.random() < 0.6:
            words = [w if i < start else words[min(start + (i - start) % period, len(words) - 1)] for i, w in enumerate(words)]
        yield rng.choice([" ", "\n", " \t"]).join(words)


def _frame(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in enumerate(texts)], "doc_id long, text string, runs string, collapsed string")


def test_runs_match_all_periods(spark):
    texts = [*_texts(random.Random(1)), *(t for t in ODD if t is None or len(t) < 1000)]
    out = {r.doc_id: r for r in collapse_repeats(_frame(spark, texts)).collect()}
    assert len(out) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = _plain(words)
        dropped = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in out[i].runs] == runs
        assert out[i].collapsed.encode() == b" ".join(w for at, w in enumerate(words) if at not in dropped)


def test_longest_run_and_digests(spark):
    docs = _frame(spark, ODD).drop("runs")
    out = {r.doc_id: r for r in repeated_stretches(docs).collect()}
    none = "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"  # of the empty string
    for i in range(4):
        assert out[i][1:6] == (0, None, None, None, None) and out[i].runs_sha256 == none
    assert out[0].collapsed_sha256 == out[2].collapsed_sha256 == none
    assert out[4][1:6] == (1, 0, 40_000, 1, 40_000_000)
    assert out[6][1:6] == (1, 0, 12, 2, 6000)
    assert out[7][1:6] == (4, 0, 84, 28, 3000)
    assert repeated_stretches(docs.limit(0)).count() == 0
