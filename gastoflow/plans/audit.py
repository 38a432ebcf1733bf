"""Accounting for raw rows: what the Silver build drops, and a quality profile of the feed.

The profile has to know exact repeats, so it flags every raw row, groups the rows by
a digest and counts copies.  The counts are summed per trip id before the kept trips
are looked up.  The dropped rows only need ids and reasons.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.functions.text import ci, is_blank
from gastoflow.plans.silver import Feed, with_parent, with_parent_flag
from gastoflow.plans.validation import negative_any, parsed_view, unconvertible_any
from gastoflow.schemas import RAW_TABLES


def _own_reason(table: str) -> Column:
    """Why a raw row is dropped by its own values (NULL otherwise), in order of precedence."""
    reason = F.when(is_blank("id_viagem"), F.lit("blank_id"))
    if table == "raw_viagem":
        reason = reason.when(is_blank("nome_orgao_superior"), F.lit("blank_agency"))
    if table == "raw_pagamento":
        reason = reason.when(is_blank("tipo_pagamento"), F.lit("blank_type"))
    return reason


def row_digest(columns: list[str]) -> Column:
    """SHA-256 of a row's values, each with its length; null differs from the empty text."""
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.char_length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]), 256)


def _issue_counts(feed: Feed, table: str) -> DataFrame:
    """Raw rows (``n``) and repeated ones (``repeats``) per reason to drop them and other flags."""
    raw = feed.raw.by_name()[table]
    flagged = parsed_view(raw, table).select(
        "id_viagem", _own_reason(table).alias("reason"), F.coalesce(unconvertible_any(table), F.lit(False)).alias("unconvertible"),
        F.coalesce(negative_any(table), F.lit(False)).alias("negative"), row_digest(raw.columns).alias("row"))
    flags = ["id_viagem", "reason", "unconvertible", "negative"]
    counts = flagged.groupBy(*flags, "row").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy(*flags).agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("repeats"))
    if table == "raw_viagem":
        return counts
    trips = feed.kept_trips.select(ci("id_viagem").alias("key")).distinct().withColumn("found", F.lit(True))
    orphan = F.when(F.col("found").isNull(), F.lit("orphan"))
    return with_parent_flag(counts, trips, "found").withColumn("reason", F.coalesce("reason", orphan))


def silver_dropped_rows_of(feed: Feed) -> DataFrame:
    """Dropped rows per table and reason.

    Child rows are counted per trip id first; only those counts are looked up
    among the kept trips.
    """
    parts = []
    for table in RAW_TABLES:
        rows = feed.raw.by_name()[table]
        own = _own_reason(table).alias("reason")
        if table == "raw_viagem":
            dropped = rows.groupBy(own).agg(F.count(F.lit(1)).alias("n")).where("reason IS NOT NULL")
        else:
            counted = rows.groupBy("id_viagem", own).agg(F.count(F.lit(1)).alias("n"))
            orphans = with_parent(counted.where("reason IS NULL"), feed.kept_trips, "left_anti")
            dropped = counted.where("reason IS NOT NULL").select("reason", "n").unionByName(
                orphans.select(F.lit("orphan").alias("reason"), "n"))
        parts.append(dropped.groupBy(F.lit(table).alias("table_name"), "reason")
                     .agg(F.sum("n").cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def raw_quality_profile_of(feed: Feed) -> DataFrame:
    parts = []
    for table in RAW_TABLES:
        issue = lambda name, n: F.struct(name.alias("issue"), F.col(n).alias("rows"))
        issues = F.array(issue(F.col("reason"), "n"), issue(F.when(F.col("unconvertible"), F.lit("unconvertible")), "n"),
                         issue(F.when(F.col("negative"), F.lit("negative")), "n"), issue(F.lit("exact_repeat"), "repeats"))
        found = _issue_counts(feed, table).select(F.col("reason").isNull().alias("kept"), F.inline(issues)) \
            .where("issue IS NOT NULL AND rows > 0")
        parts.append(found.groupBy(F.lit(table).alias("table_name"), "issue", "kept")
                     .agg(F.sum("rows").cast("bigint").alias("rows")))
    return reduce(DataFrame.unionByName, parts)


def silver_dropped_rows(spark: SparkSession, source: str) -> DataFrame:
    """Raw rows the Silver build drops silently, per table and reason."""
    return silver_dropped_rows_of(Feed.read(spark, source))


def raw_quality_profile(spark: SparkSession, source: str) -> DataFrame:
    """Blank-keyed, orphaned, malformed, negative and repeated raw rows, kept or dropped."""
    return raw_quality_profile_of(Feed.read(spark, source))

