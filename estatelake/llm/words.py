"""Vectorised tokenisation of UTF-8 text in Arrow batches.

A word is a run of bytes other than ASCII white space, with A-Z lower-cased.
Words are hashed to 64 bits for a whole slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this many bytes; a longer text is a
# slice of its own.  Working memory is some fifty bytes per byte of a slice.
SLICE_BYTES = 1 << 20

_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_SOLID = ~_SPACE
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)[_LOWER]
_BASE = 0x9E3779B97F4A7C15
_POWERS: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def text_slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Slices of whole texts: first row, bytes, and the byte offset of each text
    and of the slice's end.  A null text is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    row = 0
    while row < len(texts):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, "right")) - 1)
        yield row, data[offsets[row]:offsets[last]], offsets[row:last + 1] - offsets[row]
        row = last


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word
    (with the number of words last)."""
    if not len(data):
        return np.empty(0, np.int64), np.empty(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = _SOLID[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = ~solid[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~solid[1:]
    starts = np.flatnonzero(solid & (before | edge[:-1]))
    ends = np.flatnonzero(solid & (after | edge[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def _powers() -> tuple[np.ndarray, np.ndarray]:
    if not _POWERS:
        def powers(base: int) -> np.ndarray:
            out = np.full(SLICE_BYTES + 1, base, np.uint64)
            out[0] = 1
            return np.cumprod(out, dtype=np.uint64)
        _POWERS[0] = powers(_BASE), powers(pow(_BASE, -1, 1 << 64))
    return _POWERS[0]


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the words, from one running polynomial sum over the bytes."""
    power, inverse = _powers()
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = int(np.searchsorted(ends, base + SLICE_BYTES, "right"))
        if j <= i:  # one word longer than a slice
            word = _LOWER[data[base:ends[i]]].tobytes()
            out[i] = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
            i += 1
            continue
        sums = np.zeros(ends[j - 1] - base + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[data[base:ends[j - 1]]] * power[:len(sums) - 1], out=sums[1:])
        out[i:j] = (sums[ends[i:j] - base] - sums[starts[i:j] - base]) * inverse[starts[i:j] - base]
        i = j
    return mix(out)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` consecutive words (order matters)."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    total = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        total *= np.uint64(_BASE)
        total += words[k:len(words) - size + 1 + k]
    return mix(total)
