"""Near-duplicate groups by a chosen-path set similarity join.

A text's set holds its distinct five-word shingles.  Each of several
independent trees sends every text down randomly chosen paths: a node picks
one or two of the text's minwise tokens, ``1 / similarity`` on average, and the
text goes to one child for each token picked.  Similar texts share most tokens
and tend to meet again at the end of a path; others part.

Nodes with few texts are compared exhaustively, but for pairs already
connected.  Nodes with many texts first link every text to the node's most
central one, then branch further, one child for each text.  Texts of large nodes
that are still in different groups then go through an exact join on their rarest
shingles: texts on one template differ in those, similar ones share some.
Pairs whose minwise tokens agree too rarely are ruled out first; all links are
confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelake.llm.components import connected_components
from estatelake.llm.words import gram_hashes, mix, text_slices, word_hashes, word_spans
from estatelake.operators.lineage import cut_lineage

SHINGLE_WORDS = 5
TOKENS = 128  # minwise tokens per text
_MULTIPLIERS = np.random.default_rng(11).integers(1, 1 << 63, TOKENS, dtype=np.uint64) | np.uint64(1)
_COUNTERS = 1 << 20  # of shingles; they set the order of shingles only
SHORT_LIST = 2_000_000  # ids, of 8 bytes each, that may go to every executor
_SKETCH = "doc_id long, n_shingles long, set_high long, set_low long, tokens binary, brief binary"


@dataclass(frozen=True)
class JoinSettings:
    """``percent``: links need this share of common shingles in the union.
    ``trees`` and ``levels``: more trees raise recall; more levels part texts
    that share little.  ``small``: largest node compared exhaustively.
    ``deeper``: how often nodes above that size branch again, by ``levels``."""
    percent: int = 75
    trees: int = 10
    levels: int = 4
    small: int = 24
    deeper: int = 3


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer than five
    words is one shingle, an empty one has none."""
    for _, data, offsets in text_slices(texts):
        starts, ends, first = word_spans(data, offsets)
        words = word_hashes(data, starts, ends)
        grams = gram_hashes(words, SHINGLE_WORDS)
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= SHINGLE_WORDS:
                yield np.unique(grams[a:b - SHINGLE_WORDS + 1])
            else:
                yield gram_hashes(words[a:b], int(b - a)) if b > a else np.empty(0, np.uint64)


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 256):
            part = batch.slice(at, 256)
            sets = list(shingle_sets(part["text"]))
            sizes = np.array([len(s) for s in sets], np.int64)
            full = np.flatnonzero(sizes)
            tokens, keys = np.zeros((len(sets), TOKENS), np.uint32), np.zeros((2, len(sets)), np.uint64)
            if len(full):
                flat = np.concatenate(sets)
                bounds = (np.cumsum(sizes) - sizes)[full]
                for k in range(TOKENS):
                    tokens[full, k] = np.minimum.reduceat(flat * _MULTIPLIERS[k], bounds) >> np.uint64(32)
                for k in range(2):
                    keys[k, full] = np.add.reduceat(mix(flat + np.uint64(k + 1)), bounds)
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(sizes), pa.array(keys[0].view(np.int64)), pa.array(keys[1].view(np.int64)),
                 pa.array([t.tobytes() for t in tokens], pa.binary()),
                 pa.array([t.tobytes() for t in tokens.astype(np.uint8)], pa.binary())],
                ["doc_id", "n_shingles", "set_high", "set_low", "tokens", "brief"])


def _branch(levels: int, extra: float):
    """Tasks that send texts ``levels`` further down from their ``nodes``; a node picks one
    token, and a second with the chance ``extra``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 4096):
                part = batch.slice(at, 4096)
                tokens = np.frombuffer(b"".join(part["tokens"].to_pylist()), np.uint32).reshape(-1, TOKENS)
                lists = part["nodes"]
                row = np.repeat(np.arange(len(part)), lists.value_lengths().to_numpy(zero_copy_only=False))
                node = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
                for _ in range(levels):
                    draw = mix(node + np.uint64(1))
                    first = (draw % np.uint64(TOKENS)).astype(np.int64)
                    second = (first + 1 + (draw >> np.uint64(20)).astype(np.int64) % (TOKENS - 1)) % TOKENS
                    twice = np.flatnonzero((mix(node + np.uint64(2)) >> np.uint64(11)) * 2.0 ** -53 < extra)
                    pick = np.concatenate([first, second[twice]])
                    row, node = np.concatenate([row, row[twice]]), np.concatenate([node, node[twice]])
                    value = tokens[row, pick].astype(np.uint64)
                    node = mix(mix(node) + (value << np.uint64(8)) + pick.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(pa.array(row)), pa.array(node.view(np.int64))], ["doc_id", "node"])
    return run


def _confirm(percent: int):
    """Tasks that keep the pairs whose full sets are similar enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, None
        for batch in batches:
            for at in range(0, len(batch), 64):
                part = batch.slice(at, 64)
                keep = []
                for a, one, other in zip(part["a"].to_pylist(), part["text_a"], shingle_sets(part["text_b"])):
                    if a != last:
                        last, known = a, next(shingle_sets(pa.array([one.as_py()], pa.large_string())))
                    common = len(np.intersect1d(known, other, assume_unique=True))
                    union = len(known) + len(other) - common
                    keep.append(union > 0 and 100 * common >= percent * union)
                yield pa.RecordBatch.from_arrays([part["a"], part["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return run


def _alike(percent: int):
    """Tasks that drop the pairs whose tokens agree four standard deviations too rarely."""
    share = percent / 100
    least = TOKENS * share - 4 * (TOKENS * share * (1 - share)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(-1, TOKENS) for c in ("brief_a", "brief_b"))
            yield batch.select(["a", "b"]).filter(pa.array((one == other).sum(1) >= least))
    return run


def _texts_of(docs: DataFrame, some: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` is not in ``some``.  A short list of ids goes to
    the texts, so that the others are never shuffled."""
    ids = some.select("doc_id").distinct()
    return docs.join(F.broadcast(ids) if some.count() <= SHORT_LIST else ids, "doc_id", "left_semi")


def _confirmed(pairs: DataFrame, unique: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    brief = unique.select("doc_id", "brief")
    pairs = cut_lineage(pairs.join(brief.toDF("b", "brief_b"), "b").join(brief.toDF("a", "brief_a"), "a")
                        .select("a", "b", "brief_a", "brief_b").mapInArrow(_alike(percent), "a long, b long"))
    texts = _texts_of(docs, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")))
    both = (pairs.join(texts.toDF("b", "text_b"), "b")
            .join(texts.toDF("a", "text_a"), "a").select("a", "b", "text_a", "text_b"))
    return cut_lineage(both.mapInArrow(_confirm(percent), "a long, b long"))


def near_duplicate_groups(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``
    (``doc_id`` long, ``text``; other columns are ignored).

    Groups are the connected components of all links; ``component_id`` is the
    smallest ``doc_id`` of the group and only that document is ``kept``.  Texts
    that are null, empty or only white space link with nothing.  Rows that share
    a ``doc_id`` are one document, which links if any of its texts does.  A row
    without ``doc_id`` stays alone: its ``component_id`` is null and it is kept.

    Texts with equal sets are one candidate, so copies cost one row each however
    many there are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = cut_lineage(docs.mapInArrow(_sketches, _SKETCH))
    named = sketches.where("doc_id is not null and n_shingles > 0")
    classes = named.groupBy("set_high", "set_low", "n_shingles").agg(
        F.min("doc_id").alias("first_id"), F.min("tokens").alias("tokens"), F.min("brief").alias("brief"))
    unique = cut_lineage(classes.select(F.col("first_id").alias("doc_id"), "tokens", "brief"))
    links = _similar_links(unique, docs, settings)
    copies = (named.join(classes.select("set_high", "set_low", "n_shingles", "first_id"),
                         ["set_high", "set_low", "n_shingles"])
              .select(F.col("doc_id").alias("a"), F.col("first_id").alias("b")))
    groups = connected_components(links.union(copies))
    return (sketches.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))))


def _similar_links(unique: DataFrame, docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Links between texts with different sets that connect all groups."""
    roots = F.array(*[F.lit(int(x)) for x in np.random.default_rng(13).integers(0, 1 << 62, settings.trees)])
    frontier = unique.select("doc_id", "tokens", roots.alias("nodes"))
    stars, small, crowded = [], [], None
    for depth in range(settings.deeper + 1):
        # Texts in large nodes are alike, so with more than one child their places would multiply.
        extra = 0.0 if depth else 100 / settings.percent - 1
        places = frontier.mapInArrow(_branch(settings.levels, extra), "doc_id long, node long")
        sizes = places.groupBy("node").agg(F.count("*").alias("size")).where("size > 1")
        shared = cut_lineage(places.join(sizes, "node"))
        crowds = shared.groupBy("doc_id").agg(F.sum("size").alias("company"))
        centres = (shared.join(crowds, "doc_id").groupBy("node")
                   .agg(F.max(F.struct("company", -F.col("doc_id"))).alias("most"))
                   .select("node", (-F.col("most.col2")).alias("centre")))
        stars.append(shared.join(centres, "node").where("doc_id != centre")
                     .select(F.col("centre").alias("a"), F.col("doc_id").alias("b")))
        small.append(shared.where(F.col("size") <= settings.small))
        large = shared.where(F.col("size") > settings.small)
        crowded = crowded or large
        if depth == settings.deeper or large.isEmpty():
            break
        frontier = unique.select("doc_id", "tokens").join(large.groupBy("doc_id").agg(F.collect_set("node").alias("nodes")), "doc_id")
    # Each text meets its most frequent centre first; most other pairs are within a group then.
    spokes = cut_lineage(_together(stars).groupBy("a", "b").agg(F.count("*").alias("meetings")))
    nearest = spokes.groupBy("b").agg(F.max(F.struct("meetings", "a"))["a"].alias("a")).select("a", "b")
    links = _confirmed(nearest, unique, docs, settings.percent)
    groups = cut_lineage(connected_components(links))
    rest = _between_groups(spokes.select("a", "b"), groups).union(_unconnected_pairs(_together(small), groups)).distinct()
    links = cut_lineage(groups.toDF("a", "b").union(_confirmed(rest, unique, docs, settings.percent)))
    apart = cut_lineage(_apart(crowded, connected_components(links)))
    if apart.isEmpty():
        return links
    return links.union(_confirmed(_rare_pairs(apart, docs, settings.percent), unique, docs, settings.percent))


def _apart(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    """``doc_id`` and group (``of``) of the texts in large nodes that hold several groups."""
    members = (crowded.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
               .select("node", "doc_id", F.coalesce("component", "doc_id").alias("of")))
    mixed = members.groupBy("node").agg(F.min("of").alias("low"), F.max("of").alias("high")).where("low < high").select("node")
    return members.join(mixed, "node").select("doc_id", "of").distinct()


def _shingle_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(_COUNTERS, np.int64)
    for batch in batches:
        for shingles in shingle_sets(batch["text"]):
            np.add.at(total, shingles % np.uint64(_COUNTERS), 1)
    some = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["counter", "n"])


def _rarest(counts: np.ndarray, percent: int):
    """Tasks that give each text's rarest shingles, of which a similar text must share one, with
    how many of its shingles are ``left`` from there on.  Shingles that no other text has are left out."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 1024):
                part = batch.slice(at, 1024)
                kept, left, sizes = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], []
                for shingles in shingle_sets(part["text"]):
                    n = len(shingles)
                    often = counts[shingles % np.uint64(_COUNTERS)]
                    order = np.lexsort((shingles, often))[:n + 1 + -percent * n // 100 if n else 0]
                    some = np.flatnonzero(often[order] > 1)
                    kept.append(shingles[order[some]])
                    left.append(n - some)
                    sizes.append(n)
                row = pa.array(np.repeat(np.arange(len(part)), [len(k) for k in kept[1:]]))
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"].take(row), part["of"].take(row), pa.array(sizes, pa.int64()).take(row),
                     pa.array(np.concatenate(left)), pa.array(np.concatenate(kept).view(np.int64))], ["doc_id", "of", "n", "left", "shingle"])
    return run


def _rare_pairs(apart: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """All pairs of texts in different groups that can be similar enough by their rarest shingles.

    With all shingles in one order, the rarest first, two sets share at most what
    follows their first common shingle in either.  Only shingles that leave enough
    behind them in both sets make a pair; those of a template stand too late for it.
    Shingles may share a counter, which changes the order but loses no pair.
    """
    texts = _texts_of(docs, apart).join(apart, "doc_id").select("doc_id", "of", "text")
    counted = texts.select("text").mapInArrow(_shingle_counts, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(_COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    rare = cut_lineage(texts.mapInArrow(_rarest(counts, percent), "doc_id long, of long, n long, left long, shingle long"))
    groups = rare.groupBy("shingle", "of").agg(F.count("*").alias("members"), F.min("n").alias("least"))
    # Of two texts in different groups one is outside the shingle's largest group, so that group never meets itself.
    shared = (groups.groupBy("shingle").agg(F.max_by("of", F.struct("members", "of")).alias("main"), F.min("least").alias("least"), F.count("*").alias("groups"))
              .where("groups > 1").drop("groups"))
    fits = lambda n, left, other: f"{percent} * ({n} + {other}) <= {100 + percent} * {left}"
    rare = cut_lineage(rare.join(shared, "shingle").where(fits("n", "left", "least")))
    one = rare.where("of != main").select("shingle", *[F.col(c).alias(f"{c}_a") for c in ("doc_id", "of", "n", "left")])
    other = rare.select("shingle", *[F.col(c).alias(f"{c}_b") for c in ("doc_id", "of", "n", "left")])
    return (one.join(other, "shingle").where(f"of_a != of_b and {fits('n_a', 'left_a', 'n_b')} and {fits('n_b', 'left_b', 'n_a')}")
            .select(F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct())


def _together(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for part in parts[1:]:
        out = out.union(part)
    return out


def _between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose texts are not in one group yet."""
    return (pairs.join(groups.toDF("a", "group_a"), "a", "left").join(groups.toDF("b", "group_b"), "b", "left")
            .where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select("a", "b"))


def _unconnected_pairs(small: DataFrame, groups: DataFrame) -> DataFrame:
    """Pairs that share a small node and are not in one group yet."""
    member = F.struct(F.coalesce("component", "doc_id").alias("of"), F.col("doc_id").alias("id"))
    nodes = (small.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .groupBy("node").agg(F.sort_array(F.collect_set(member)).alias("members"))
             .where(F.col("members")[0]["of"] != F.element_at("members", -1)["of"])
             .select("members").distinct())
    return (nodes.select("members", F.explode("members").alias("one"))
            .select("one", F.explode(F.filter("members", lambda m: m["of"] > F.col("one.of"))).alias("other"))
            .select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).distinct())
