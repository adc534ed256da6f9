"""SentencePiece encoding and decoding.

An Aho-Corasick automaton holds all pieces.  One pass over a text yields every
piece that ends at each position, and each relaxes the best score there, so the
pass leaves the best segmentation (Viterbi).  Characters without a piece are
written as their UTF-8 bytes, so decoding restores every text exactly.

Files of merge-based vocabularies hold merge ranks in place of log
probabilities.  By Zipf's law a piece of rank r is about as likely as 1 / r, so
its score is -log(r) then.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from estatelake.llm.memory import remembered

REMEMBERED_CHUNKS = 250_000  # some 200 bytes each
_MARK = "▁"  # how vocabulary files write a space


@dataclass(frozen=True)
class Pieces:
    """``text`` and ``score`` of every ordinary piece by id, and the id of every byte."""
    text: dict[int, str]
    score: dict[int, float]
    byte: list[int]

    @staticmethod
    def read(model_file: str) -> Pieces:
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        text = {i: model.id_to_piece(i).replace(_MARK, " ") for i in ids
                if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))}
        score = {i: model.get_score(i) for i in text}
        if all(s == int(s) for s in score.values()):
            score = {i: -math.log(2 - s) for i, s in score.items()}
        byte = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if not all(map(model.is_byte, byte)):
            raise ValueError(f"{model_file} has no piece for each byte, so some texts could not be restored")
        return Pieces(text, score, byte)


# Ways to cut a text where no piece can lie across a cut, finest first: what no
# piece may contain, and the chunks.  The best segmentation of a text is then
# that of its chunks, and chunks recur often.
_CUTS = [(r"[^ ] |\n.|.\n|(?!_)\w[^\w ]", r" *[^\w \n]*(?:\w*_[^\w \n]+)*\w*|\n"),
         (r"[^ ] ", r" *[^ ]+| +")]


class Encoder:
    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.alphabet = {c for text in pieces.text.values() for c in text}
        by_bytes = min(pieces.score.values()) - 10  # worse than any piece
        self.automaton = ahocorasick.Automaton()
        for c in self.alphabet:
            self.automaton.add_word(c, (1, by_bytes, -1))
        for i, text in pieces.text.items():
            self.automaton.add_word(text, (len(text), pieces.score[i], i))
        self.automaton.make_automaton()
        self.chunk = next((regex.compile(chunk, regex.DOTALL) for never, chunk in _CUTS
                           if not any(regex.search(never, t, regex.DOTALL) for t in pieces.text.values())), None)
        self.known: dict[str, bytes] = {}

    def segment(self, text: str) -> bytes:
        """Ids of the best segmentation, as 32-bit integers."""
        if self.alphabet.issuperset(text):
            ids = self._best_path(text)
        else:  # a character that is in no piece parts what stands before and after it
            ids = []
            for covered, run in groupby(text, self.alphabet.__contains__):
                ids += self._best_path("".join(run)) if covered else self._bytes("".join(run))
        return np.array(ids, np.int32).tobytes()

    def _bytes(self, text: str) -> list[int]:
        return [self.pieces.byte[b] for b in text.encode()]

    def _best_path(self, text: str) -> list[int]:
        best = [0.0] + [-math.inf] * len(text)
        via: list = [None] * (len(text) + 1)
        for last, edge in self.automaton.iter(text):
            total = best[last + 1 - edge[0]] + edge[1]
            if total > best[last + 1]:
                best[last + 1], via[last + 1] = total, edge
        out, end = [], len(text)
        while end:
            length, _, piece = via[end]
            out += (piece,) if piece >= 0 else self._bytes(text[end - 1])[::-1]
            end -= length
        return out[::-1]

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, which gets one space in front unless it is empty."""
        if not text:
            return np.empty(0, np.int32)
        if not self.chunk:
            return np.frombuffer(self.segment(" " + text), np.int32)
        known, chunks = self.known, self.chunk.findall(" " + text)
        if len(known) > REMEMBERED_CHUNKS:
            known.clear()
        for chunk in set(chunks):
            if chunk not in known:
                known[chunk] = self.segment(chunk)
        return np.frombuffer(b"".join(map(known.__getitem__, chunks)), np.int32)


class Decoder:
    def __init__(self, pieces: Pieces):
        known = {i: t.encode() for i, t in pieces.text.items()} | {i: bytes([b]) for b, i in enumerate(pieces.byte)}
        self.bytes = np.full(max(known) + 2, b"", object)  # the last place stands for all other ids
        for i, text in known.items():
            self.bytes[i] = text

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``; ids that stand for no text are left out, and bytes
        that form no character become U+FFFD."""
        other = len(self.bytes) - 1
        texts = self.bytes[np.where((ids >= 0) & (ids < other), ids, other)].tolist()
        return b"".join(texts).decode("utf-8", "replace").removeprefix(" ")


def _extended(frame: DataFrame, name: str, kind: T.DataType, run) -> DataFrame:
    frame = frame.drop(name)
    return frame.mapInArrow(run, T.StructType([*frame.schema, T.StructField(name, kind)]))


def encode_texts(docs: DataFrame, model_file: str) -> DataFrame:
    """``docs`` with the piece ids of ``text`` in ``token_ids`` (replaced if there).
    A null text has null, an empty one an empty list."""
    pieces = docs.sparkSession.sparkContext.broadcast(Pieces.read(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = remembered(f"piece encoder:{model_file}", lambda: Encoder(pieces.value))
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                ids = [encoder.encode(t.as_py() or "") for t in part["text"]]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                column = pa.ListArray.from_arrays(ends, np.concatenate(ids), mask=part["text"].is_null())
                yield pa.RecordBatch.from_arrays([*part.columns, column], [*part.schema.names, "token_ids"])

    return _extended(docs, "token_ids", T.ArrayType(T.IntegerType()), run)


def decode_texts(encoded: DataFrame, model_file: str) -> DataFrame:
    """``encoded`` with the text of ``token_ids`` in ``decoded`` (replaced if there);
    null ids have null."""
    pieces = encoded.sparkSession.sparkContext.broadcast(Pieces.read(model_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(pieces.value)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.slice(at, 1000)
                texts = [decoder.decode(ids.values.fill_null(-1).to_numpy(zero_copy_only=False)) if ids.is_valid else None
                         for ids in part["token_ids"]]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())],
                                                 [*part.schema.names, "decoded"])

    return _extended(encoded, "decoded", T.StringType(), run)
