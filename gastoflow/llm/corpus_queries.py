"""Jobs over a folder of corpus tables, each taking ``(spark, source)``.

The folder holds ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality,
toxic) and ``benchmark`` (item_id, text) as Parquet.  Tokenizer files are looked
up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.llm.bpe_codec import round_trip_digests
from gastoflow.llm.compression_quality import score_quality, train_quality
from gastoflow.llm.decontaminate import benchmark_leaks
from gastoflow.llm.domain_score import score_domain
from gastoflow.llm.exact_dedup import ascii_lower, exact_duplicates
from gastoflow.llm.labelled import fold
from gastoflow.llm.near_duplicates import near_duplicates
from gastoflow.llm.packing import pack_documents
from gastoflow.llm.repeated_passages import remove_repeats
from gastoflow.llm.source_divergence import source_divergence
from gastoflow.llm.token_counts import count_tokens
from gastoflow.llm.toxic_passages import score_toxicity, train_toxicity
from gastoflow.operators.joins import bounded_broadcast

#: Most labelled documents that are broadcast to mark them; more are joined by a shuffle.
MARKED_DOCUMENTS = 2_000_000
#: Documents at least this likely to be toxic count as toxic.
TOXIC = 0.3


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def documents(spark: SparkSession, source: str) -> DataFrame:
    return table(spark, source, "documents").select("doc_id", "text")


def domain_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's loss difference between good texts and the whole corpus."""
    good = table(spark, source, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    docs = documents(spark, source).join(bounded_broadcast(good, MARKED_DOCUMENTS), "doc_id", "left")
    return score_domain(docs, "good").select("doc_id", "loss_difference")


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's chance of good quality; a third of the labels is held out."""
    docs, held_out = documents(spark, source), fold("doc_id", 3) == 1
    model = train_quality(docs, table(spark, source, "labels").where(~held_out))
    return score_quality(docs, model, score_col="score").select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's chance of being toxic, with its toxic passages; a quarter of the labels is held out."""
    docs, held_out = documents(spark, source), fold("doc_id", 4) == 2
    model = train_toxicity(docs, table(spark, source, "labels").where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"), "toxic_passages")


def exact_copies(spark: SparkSession, source: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and the text's digest."""
    docs = documents(spark, source)
    digest = F.sha2(ascii_lower(F.coalesce("text", F.lit(""))), 256)
    return exact_duplicates(docs.withColumn("text_sha256", digest), carry=("text_sha256",)).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def similar_documents(spark: SparkSession, source: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return near_duplicates(documents(spark, source), shingle=4, percent=85)


def without_repeats(spark: SparkSession, source: str) -> DataFrame:
    """What is left of each document without passages of 100 bytes that occur earlier."""
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["first"])
    return remove_repeats(documents(spark, source), length=100).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))


def leaked_items(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark items found in documents."""
    return benchmark_leaks(documents(spark, source), table(spark, source, "benchmark"))


def token_counts(spark: SparkSession, source: str) -> DataFrame:
    """Tokens per document, and whether they exceed a context of 2048."""
    return count_tokens(documents(spark, source), tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > 2048).alias("over_limit"))


def encoded_documents(spark: SparkSession, source: str) -> DataFrame:
    """Token ids of every document and their decoded text, as digests."""
    return round_trip_digests(documents(spark, source), tokenizer_file("byte_bpe_50k.json")).drop("text")


def source_differences(spark: SparkSession, source: str) -> DataFrame:
    """How the vocabulary of each source differs from the other sources of its language."""
    return source_divergence(table(spark, source, "documents"))


def packed_documents(spark: SparkSession, source: str) -> DataFrame:
    """Where each part of a document lies in training sequences of 1024 tokens."""
    pieces = pack_documents(documents(spark, source), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
