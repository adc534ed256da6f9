"""Bounded samples of labelled documents for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def crc_share(key: Column, parts: int) -> Column:
    """In which of ``parts`` even shares a row falls, by the CRC-32 of its id as text."""
    return F.crc32(key.cast("string").cast("binary")) % parts


def training_sample(docs: DataFrame, labels: DataFrame, rows: int) -> DataFrame:
    """``text`` and ``label`` of at most ``rows`` labelled documents, those whose ids
    have the smallest hashes.  ``labels`` has ``doc_id`` and ``label`` (0 or 1); rows
    with a null in either are left out."""
    chosen = (labels.where("doc_id is not null and label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    # The sample is bounded by ``rows``, so it may go to every task.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
