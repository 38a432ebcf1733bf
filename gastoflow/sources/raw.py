"""Read the four Raw tables (every column text, blank is '')."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.schemas import RAW_TABLES, raw_column_names, raw_schema


@dataclass(frozen=True)
class RawTables:
    viagem: DataFrame
    pagamento: DataFrame
    passagem: DataFrame
    trecho: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            "raw_viagem": self.viagem,
            "raw_pagamento": self.pagamento,
            "raw_passagem": self.passagem,
            "raw_trecho": self.trecho,
        }


def read_raw_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Raw table from ``{folder}/{table}.parquet``, columns in export order.

    The layout is fixed, so the schema is given rather than inferred from file footers.
    """
    path = f"{folder.rstrip('/')}/{table}.parquet"
    return spark.read.schema(raw_schema(table)).parquet(path).select(*raw_column_names(table))


def read_raw(spark: SparkSession, folder: str) -> RawTables:
    frames = {t: read_raw_table(spark, folder, t) for t in RAW_TABLES}
    return RawTables(frames["raw_viagem"], frames["raw_pagamento"],
                     frames["raw_passagem"], frames["raw_trecho"])


def raw_state(spark: SparkSession, folder: str, table: str) -> str:
    """A short text that changes when files of a Raw table are added, replaced or removed.

    It covers every file's path, size and time of writing; no data is read.
    """
    files = spark.read.schema(raw_schema(table)).parquet(f"{folder.rstrip('/')}/{table}.parquet").select(
        "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    each = F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(20, 0)")
    found = files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum(each), F.lit(0)).cast("string").alias("hash")).first()
    return f"{table}:{found['files']}:{found['hash']}"


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """The landing table of delivered ZIP archives."""
    return spark.read.parquet(f"{folder.rstrip('/')}/landing_archives.parquet")
