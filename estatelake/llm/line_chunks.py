"""Removal of passages that earlier documents have.

A text's lines fall into chunks.  A chunk ends where a hash that rolls over the
last lines says so, hence at the same places in every copy of a passage, whatever
surrounds it; a line of many words is a chunk of its own.  From the chunks that
occurred earlier a passage grows by single lines to where the texts part.  Its
lines are compared with the earlier ones character by character, apart from white
space around them, and it is removed if it is long enough as a whole; short
answers, brackets and headings stay.  The first occurrence of a passage stays.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelake.operators.lineage import cut_lineage


@dataclass(frozen=True)
class ChunkSettings:
    """``least_words``: words that a repeated passage needs, in one line or several.
    ``window``: lines that the rolling hash covers.  ``lines``: a chunk's lines on average."""
    least_words: int = 50
    window: int = 2
    lines: int = 4


PLACE = ("doc_id", "row_key", "at")


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, computing ``value`` once however often ``then`` refers to it."""
    return F.transform(F.array(value), then)[0]


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\r\n\f\v"))


def text_lines(text: Column) -> Column:
    """The lines of a text, each with the blank lines after it; blank lines at the
    top of a text are an entry of their own."""
    return F.split(F.coalesce(text, F.lit("")), r"\n(?=[^\S\n]*+\S)", -1)


def _chunks(text: Column, settings: ChunkSettings) -> Column:
    """The chunks of a text: first line, number of lines, and the hashes of its lines and the next one."""
    def mark(line: Column) -> Column:
        spaces = F.length(line) - F.length(F.replace(line, F.lit(" "), F.lit("")))
        return F.struct(F.xxhash64(line).alias("hash"), (spaces >= settings.least_words - 1).alias("long"), (line == "").alias("blank"))

    def ends(marks: Column) -> Column:
        rolled = lambda i: F.xxhash64(*[F.get(marks, i - k)["hash"] for k in range(settings.window)])
        return F.filter(F.transform(marks, lambda own, i: F.when(
            own["long"] | own["blank"] | F.coalesce(F.get(marks, i + 1)["long"], F.lit(True))
            | (F.pmod(rolled(i), F.lit(settings.lines)) == 0), i)), lambda end: end.isNotNull())

    def between(marks: Column, last: Column) -> Column:
        return F.transform(last, lambda end, k: _with(F.coalesce(F.get(last, k - 1) + 1, F.lit(0)), lambda at: F.struct(
            at.alias("at"), (end - at + 1).alias("size"), F.slice(marks, at + 1, end - at + 2).alias("lines"))))

    marks = F.transform(text_lines(text), lambda line: mark(_trimmed(line)))
    return _with(marks, lambda all_marks: _with(ends(all_marks), lambda last: between(all_marks, last)))


def _first_places(passages: DataFrame) -> DataFrame:
    """The first place of every hash that occurs more than once."""
    return (passages.groupBy("hash").agg(F.count("*").alias("times"), F.min(F.struct(*PLACE)).alias("first"))
            .where("times > 1").drop("times"))


def repeated_lines(docs: DataFrame, settings: ChunkSettings = ChunkSettings()) -> DataFrame:
    """Every line in a chunk, or in two neighbouring lines, whose hash occurs earlier, in a row of a smaller
    ``doc_id`` or further up: ``doc_id``, ``row_key``, ``at``, and in ``source`` the place of the earlier line.

    Chunks settle most of what is repeated.  Pairs of lines find where a repeated passage goes on beyond its
    chunks, or is too short to hold one; those within a repeated chunk need no search of their own.
    """
    copied = F.col("first").isNotNull() & ~F.struct(*PLACE).eqNullSafe(F.col("first"))
    chunks = docs.select("doc_id", "row_key", F.inline(_chunks(F.col("text"), settings)))
    # A short line alone is no passage; by the hash of its place it equals no other, and frequent ones don't meet in one task.
    passage = (F.col("size") > 1) | F.col("lines")[0]["long"]
    hashes = F.transform(F.slice("lines", F.lit(1), F.col("size")), lambda line: line["hash"])
    chunks = cut_lineage(chunks.withColumn("hash", F.when(passage, F.xxhash64(hashes)).otherwise(F.xxhash64("row_key", "at"))))
    chunks = chunks.join(_first_places(chunks.where(passage)), "hash", "left").withColumn("copied", copied)

    def pair(own: Column, i: Column) -> Column:
        after = F.get(F.col("lines"), i + 1)
        # Two long lines are chunks of their own.
        return F.when(after.isNotNull() & ~own["blank"] & ~(own["long"] & after["long"]) & (~F.col("copied") | (i == F.col("size") - 1)),
                      F.struct((F.col("at") + i).alias("at"), F.lit(2).alias("size"), F.xxhash64(own["hash"], after["hash"]).alias("hash")))

    chunks = cut_lineage(chunks.select(*PLACE, "size", F.when(F.col("copied"), F.col("first")).alias("first"),
                                       F.filter(F.transform("lines", pair), lambda p: p.isNotNull()).alias("pairs")))
    pairs = chunks.select("doc_id", "row_key", F.inline("pairs"))
    pairs = pairs.join(_first_places(pairs), "hash").where(copied)
    found = chunks.where("first is not null").select(*PLACE, "size", "first").unionByName(pairs.select(*PLACE, "size", "first"))
    return (found.select("doc_id", "row_key", "at", "first", F.explode(F.sequence(F.lit(0), F.col("size") - 1)).alias("i"))
            .groupBy("doc_id", "row_key", (F.col("at") + F.col("i")).alias("at"))
            .agg(F.min(F.struct("first.doc_id", "first.row_key", (F.col("first.at") + F.col("i")).alias("at"))).alias("source")))


def _same_row(one: DataFrame, other: DataFrame) -> Column:
    return (one["row_key"] == other["of_key"]) & one["doc_id"].eqNullSafe(other["of_id"])


def _earlier_lines(docs: DataFrame, settings: ChunkSettings) -> DataFrame:
    """Per row with repeated lines (``of_id``, ``of_key``), their numbers and the texts of the earlier lines in ``earlier``."""
    found = cut_lineage(repeated_lines(docs, settings))
    wanted = (found.groupBy(F.col("source.doc_id").alias("of_id"), F.col("source.row_key").alias("of_key"))
              .agg(F.collect_set("source.at").alias("wanted")))
    line = _with(text_lines(F.col("text")), lambda lines: F.transform(
        "wanted", lambda at: F.struct(at.alias("at"), _trimmed(F.get(lines, at)).alias("line"))))
    sources = docs.join(wanted, _same_row(docs, wanted)).select("of_id", "of_key", F.inline(line))
    here = ((found["source.row_key"] == sources["of_key"]) & (found["source.at"] == sources["at"])
            & found["source.doc_id"].eqNullSafe(sources["of_id"]))
    return (found.join(sources, here).groupBy(found["doc_id"].alias("of_id"), found["row_key"].alias("of_key"))
            .agg(F.sort_array(F.collect_set(F.struct(found["at"], "line"))).alias("earlier")))


def _without(lines: Column, starts: Column, ends: Column) -> Column:
    """The text of ``lines`` without those from each of ``starts`` to the same of ``ends``."""
    def between(k: Column) -> Column:
        return _with(F.coalesce(F.get(ends, k - 1) + 1, F.lit(0)),
                     lambda low: F.slice(lines, low + 1, F.coalesce(F.get(starts, k), F.size(lines)) - low))

    text = F.array_join(F.flatten(F.transform(F.sequence(F.lit(0), F.size(starts)), between)), "\n")
    return F.regexp_replace(text, r"^\s++$", "")


def remove_repeated_chunks(docs: DataFrame, settings: ChunkSettings = ChunkSettings()) -> DataFrame:
    """``docs`` without the passages of ``least_words`` or more that an earlier document (or the
    same text further up) has too; ``removed_chunks`` counts the places where lines were taken out.

    All rows and other columns stay; a text made of repeated passages only becomes
    empty.  Null texts stay null.  Rows equal in ``doc_id`` and ``text`` are one
    document and keep the same passages.
    """
    inner = {c: f"own_{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    keyed = docs.drop("removed_chunks").withColumnsRenamed(inner).withColumn("row_key", F.xxhash64("doc_id", "text"))
    earlier = _earlier_lines(keyed, settings)

    def passages(lines: Column) -> Column:
        same = F.filter("earlier", lambda one: _trimmed(F.get(lines, one["at"])) == one["line"])
        edge = lambda gone, step: F.filter(gone, lambda at, i: ~F.get(gone, i + step).eqNullSafe(at + step))
        return _with(F.transform(same, lambda one: one["at"]),
                     lambda gone: F.arrays_zip(edge(gone, -1).alias("start"), edge(gone, 1).alias("end")))

    def cut(lines: Column) -> Column:
        words = lambda chunk: F.size(F.split(F.btrim(F.array_join(F.slice(lines, chunk["start"] + 1, chunk["end"] - chunk["start"] + 1), " "), F.lit(" \t\r\n\f\v")), r"\s+"))
        return _with(F.filter(passages(lines), lambda chunk: words(chunk) >= settings.least_words), lambda long: F.struct(
            F.when(F.size(long) > 0, _without(lines, long["start"], long["end"])).otherwise(F.col("text")).alias("text"), F.size(long).alias("chunks")))

    result = F.when(F.col("earlier").isNotNull(), _with(text_lines(F.col("text")), cut))
    return (keyed.join(earlier, _same_row(keyed, earlier), "left").withColumn("result", result)
            .withColumn("text", F.coalesce("result.text", "text")).withColumn("removed_chunks", F.coalesce("result.chunks", F.lit(0)))
            .withColumnsRenamed({v: k for k, v in inner.items()})
            .select(*[c for c in docs.columns if c != "removed_chunks"], "removed_chunks"))
