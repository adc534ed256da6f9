"""From raw documents to training tokens, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder of the tables, and returns a frame that is stored before the next
stage reads it.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelake.llm.decontamination import find_leaks
from estatelake.llm.line_chunks import remove_repeated_chunks
from estatelake.llm.near_duplicates import near_duplicate_groups
from estatelake.llm.pieces import encode_texts
from estatelake.llm.quality import score_quality, train_quality
from estatelake.operators.lineage import checkpoint_root

LEAST_QUALITY = 0.3


def drop_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that are likely enough to be labelled good."""
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    model = train_quality(docs, labels)
    return score_quality(docs, model).where(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that earlier documents have; documents of nothing else go."""
    cut = remove_repeated_chunks(docs)
    changed = F.col("removed_chunks") > 0
    return (cut.where(~changed | (F.trim("text") != ""))
            .withColumn("n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars")).cast("long"))
            .select(*docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return docs.join(near_duplicate_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the piece ids of each text."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", cut_repeated_passages),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each stored in a new folder of the shared storage."""
    store = f"{checkpoint_root(spark)}/corpus-{uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{store}/{number}")
        docs = spark.read.parquet(f"{store}/{number}")
    return docs
