"""Prepare a corpus for training: filter, deduplicate, decontaminate and encode it.

``run(spark, source)`` applies the stages in order to the ``documents`` table of
a source folder.  Every stage works on all that the one before it kept; its
result is written as Parquet and read again, so a lost executor repeats no
earlier stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from gastoflow.llm.bpe_codec import encode_documents
from gastoflow.llm.corpus_queries import TOXIC, table, tokenizer_file
from gastoflow.llm.decontaminate import drop_leaks
from gastoflow.llm.exact_dedup import drop_exact_duplicates
from gastoflow.llm.near_duplicates import drop_near_duplicates
from gastoflow.llm.toxic_passages import score_toxicity, train_toxicity
from gastoflow.session import warehouse_root


def reject_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents that are not toxic; the model learns from all labels of the source.

    All are kept if the labels show no word to be toxic.
    """
    model = train_toxicity(docs, table(spark, source, "labels"))
    if not model.odds:
        return docs
    return score_toxicity(docs, model).where(f"toxicity < {TOXIC}").select(docs.columns)


def reject_exact_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def reject_near_copies(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """One document of each group that shares 80 % of its five-word shingles."""
    return drop_near_duplicates(docs)


def reject_leaks(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_leaks(docs, table(spark, source, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    """The remaining documents with their token ids."""
    return encode_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", reject_toxic),
    ("exact duplicates", reject_exact_copies),
    ("near duplicates", reject_near_copies),
    ("benchmark decontamination", reject_leaks),
    ("encoding", encode),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    folder = f"{warehouse_root(spark)}/corpus/{uuid.uuid4().hex}"
    docs = table(spark, source, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
