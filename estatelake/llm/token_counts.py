"""Token counts by byte-pair merging, without producing any token.

A word starts as one symbol per byte.  A heap gives the adjacent pair of the
lowest merge rank, a linked list joins it, and its new neighbours enter the
heap.  The word has as many tokens as it had symbols, less one per merge.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estatelake.llm.memory import remembered

# Counts of this many distinct words are remembered before starting afresh.
REMEMBERED_WORDS = 1_000_000


def byte_symbols() -> dict[int, str]:
    """The printable character that stands for each byte in merge files: itself
    where it is visible, else the next character from 256 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in visible else next(hidden)) for b in range(256)}


class WordPairMerger:
    """Counts the tokens of texts for a lower-casing word tokenizer with word ends.

    ``definition`` is the parsed tokenizer file: merges in order of rank, the
    suffix that marks a word's last symbol, the pattern that finds words, and
    special strings, which count as one token wherever they stand in a text.
    """

    def __init__(self, definition: dict):
        model = definition["model"]
        suffix = model["end_of_word_suffix"] or ""
        ids: dict[str, int] = {}
        number = lambda symbol: ids.setdefault(symbol, len(ids))
        symbols = byte_symbols()
        self.byte = [number(symbols[b]) for b in range(256)]
        self.last_byte = [number(symbols[b] + suffix) for b in range(256)]
        # Two adjacent symbols, as one number, give the rank of their merge and the merged symbol.
        self.merge: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self.merge[number(left) << 32 | number(right)] = rank << 32, number(left + right)
        split = next(p for p in definition["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.word = regex.compile(split["pattern"]["Regex"])
        special = [t["content"] for t in definition["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.known: dict[str, int] = {}

    def count_word(self, word: str) -> int:
        data, merge = word.encode(), self.merge
        symbols = [self.byte[b] for b in data]
        symbols[-1] = self.last_byte[data[-1]]
        size = tokens = len(symbols)
        after, before = [*range(1, size + 1)], [*range(-1, size - 1)]
        pairs = [merge.get(a << 32 | b) for a, b in zip(symbols, symbols[1:])]  # by the left symbol's position
        pairs.append(None)
        heap = [pair[0] | i for i, pair in enumerate(pairs) if pair]
        heapify(heap)
        while heap:
            lowest = heappop(heap)
            i = lowest & 0xFFFFFFFF
            pair = pairs[i]
            if pair is None or pair[0] | i != lowest:
                continue  # one of the two has merged with another symbol meanwhile
            tokens -= 1
            symbols[i] = symbol = pair[1]
            pairs[after[i]] = None
            after[i] = right = after[after[i]]
            left = before[i]
            pairs[i] = None
            if right < size:
                before[right] = i
                pairs[i] = pair = merge.get(symbol << 32 | symbols[right])
                if pair:
                    heappush(heap, pair[0] | i)
            if left >= 0:
                pairs[left] = pair = merge.get(symbols[left] << 32 | symbol)
                if pair:
                    heappush(heap, pair[0] | left)
        return tokens

    def count(self, text: str) -> int:
        specials = 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            specials = len(parts) - 1
        else:
            parts = [text]
        known, total = self.known, specials
        for part in parts:
            # Letters are lowered one by one, so a final sigma is like any other.
            words = self.word.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
            try:
                total += sum(map(known.__getitem__, words))
            except KeyError:
                if len(known) > REMEMBERED_WORDS:
                    known.clear()
                for word in words:
                    if word not in known:
                        known[word] = self.count_word(word)
                    total += known[word]
        return total


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``docs`` with ``n_bytes`` (UTF-8) and ``n_tokens`` of ``text`` added; a null or
    empty text has 0 of each.  Columns of these names are replaced.

    ``tokenizer_file`` is a tokenizer definition read where the job starts.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(json.load(f))
    docs = docs.drop("n_bytes", "n_tokens")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger = remembered(f"word pair merger:{tokenizer_file}", lambda: WordPairMerger(definition.value))
        for batch in batches:
            texts = pc.fill_null(batch["text"], "")
            tokens = [merger.count(t.as_py()) for t in texts]
            sizes = pc.binary_length(texts).cast(pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, sizes, pa.array(tokens, pa.int64())],
                                             [*batch.schema.names, "n_bytes", "n_tokens"])

    schema = T.StructType([*docs.schema, T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())])
    return docs.mapInArrow(run, schema)
