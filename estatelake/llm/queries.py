"""The text operations applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.credentials import find_credentials, span_list
from estatelake.llm.decontamination import find_leaks
from estatelake.llm.host_reputation import Rule, judge_urls
from estatelake.llm.labelled import crc_share
from estatelake.llm.line_chunks import remove_repeated_chunks
from estatelake.llm.near_duplicates import near_duplicate_groups
from estatelake.llm.nearest import nearest_vectors
from estatelake.llm.personal_data import CERTAIN, find_personal_data, span_text
from estatelake.llm.pieces import decode_texts, encode_texts
from estatelake.llm.quality import BoostedTrees, score_quality, train_quality
from estatelake.llm.repeats import collapse_repeats
from estatelake.llm.source_divergence import audit_sources
from estatelake.llm.token_counts import count_tokens
from estatelake.llm.toxicity import score_toxicity, train_toxicity

URL_RULES = (Rule("org", "/", "allow"), Rule("example.org", "/es/", "block"), Rule("example.org", "/en/1", "block"),
             Rule("com", "/fr/", "allow"), Rule("com", "/de/", "block"))
CONTEXT_TOKENS = 2048
LABEL_SCORE = 0.3  # from this score on a document counts as label 1


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's url by rule or host reputation.  A page's outcome is
    the quality label of the document taken from it, whose number the url's path holds."""
    pages = _table(spark, folder, "pages")
    number = F.regexp_extract("url", r"://[^/?#]*/[a-z]+/([0-9]{1,18})", 1)
    outcomes = (pages.select("url", number.try_cast("long").alias("doc_id"))
                .join(_table(spark, folder, "labels").select("doc_id", (F.col("quality") == 1).alias("good")), "doc_id"))
    return judge_urls(pages, outcomes, URL_RULES)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that earlier documents have."""
    docs = _table(spark, folder, "documents")
    return remove_repeated_chunks(docs).select("doc_id", "text", "removed_chunks")


def credential_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts by kind, a digest of the strong ones, all spans."""
    found = find_credentials(_table(spark, folder, "documents"))
    count = lambda kind: F.size(kind).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(span_list("assign", "access", "hex"), 256).alias("base_sha256"),
                        span_list("assign", "access", "hex", "linked").alias("spans"), count("linked"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, and whether decoding them restores its text."""
    model = _tokenizer("piece_bpe_32k.model")
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (decode_texts(encode_texts(docs, model), model)
            .select("doc_id", "token_ids", F.col("decoded").eqNullSafe(F.col("text")).alias("restored")))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the context length."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return (count_tokens(docs, _tokenizer("word_bpe_49k.json"))
            .select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")))


def quality_model(spark: SparkSession, folder: str) -> BoostedTrees:
    """Trees trained on four fifths of the labelled documents."""
    labels = _table(spark, folder, "labels").where(crc_share(F.col("doc_id"), 5) != 0)
    return train_quality(_table(spark, folder, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def _scored(scores: DataFrame, held_out: Column) -> DataFrame:
    return scores.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= LABEL_SCORE).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether its label was kept from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return _scored(score_quality(docs, quality_model(spark, folder)), crc_share(F.col("doc_id"), 5) == 0)


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document, and whether it is the one to keep."""
    return near_duplicate_groups(_table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was kept from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").where(crc_share(F.col("doc_id"), 4) != 2)
    model = train_toxicity(docs, labels.select("doc_id", F.col("toxic").alias("label")))
    return _scored(score_toxicity(docs, model), crc_share(F.col("doc_id"), 4) == 2)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all others."""
    vectors = _table(spark, folder, "embeddings")
    return nearest_vectors(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold an exact or edited copy of a benchmark item."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each apart."""
    return audit_sources(_table(spark, folder, "documents"))


def repeated_stretches(docs: DataFrame) -> DataFrame:
    """Stretches of every document that repeat themselves: their number, the longest one, and
    digests of all of them and of the text with each cut to its first period."""
    runs = F.array_join(F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))), "")
    # The longest one, of those the first, of those the one with the smallest period.
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("back"), (-r["period"]).alias("often"))))
    return (collapse_repeats(docs).withColumn("longest", longest)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.back")).alias("start"), "longest.length",
                    (-F.col("longest.often")).alias("period"),
                    F.expr("-1000 * longest.length div longest.often").alias("exponent_milli"),
                    F.sha2(runs, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the certain spans, all spans."""
    found = find_personal_data(_table(spark, folder, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select("doc_id", *[F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in CERTAIN],
                        F.sha2(span_text(of(*CERTAIN)), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
