"""Continuous archive ingestion with Structured Streaming.

The landing table is read as a file stream, and each Raw table is fed by a query
of its own that decodes only its member of the archives.  Each ``archive_path``
is ingested once: ``dropDuplicates`` keeps the seen paths in the query's
checkpointed state, so a re-delivered copy (identical bytes) is ignored in the
same or any later micro-batch.  Rows are parsed and checked as in the batch load
and appended to a Parquet file sink.  The sink commits each micro-batch in its
metadata log, and readers see committed files only, so a stop and restart with
the same checkpoint resumes without loss or duplicates and never rewrites
earlier output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gastoflow.plans.layers import Warehouse, count_rows
from gastoflow.plans.validation import parsed_view, too_long_any
from gastoflow.schemas import RAW_TABLES, raw_column_names
from gastoflow.session import CHECKPOINT_CONF
from gastoflow.sources.archives import archive_records, fields_to_columns


def archive_stream(spark: SparkSession, source: str, pattern: str = "landing_archives*.parquet",
                   files_per_trigger: int = 100) -> DataFrame:
    """Landing files of folder ``source`` as a stream.

    ``pattern`` matches files or folders of files.  New ones are picked up by
    later triggers.
    """
    landing = f"{source.rstrip('/')}/{pattern}"
    return (spark.readStream.schema(spark.read.parquet(landing).schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing))


def raw_rows(archives: DataFrame, table: str, year: int | str = 2025) -> DataFrame:
    """Rows of one Raw table; evaluation fails on a value wider than its column."""
    rows = parsed_view(fields_to_columns(archive_records(archives, [table], year), table), table)
    error = F.raise_error(F.concat(F.lit(f"{table}: a value of trip "), "id_viagem", F.lit(" is over its width")))
    return rows.where(F.when(too_long_any(table), error.cast("boolean")).otherwise(True)) \
        .select(*raw_column_names(table))


def start_archive_ingest(archives: DataFrame, warehouse: Warehouse, checkpoint: str,
                         tables: Sequence[str] = RAW_TABLES, available_now: bool = True) -> dict[str, StreamingQuery]:
    """Start one ingest query for each Raw table."""
    first_seen = archives.select("archive_path", "content").dropDuplicates(["archive_path"])
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return {table: raw_rows(first_seen, table).writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{checkpoint}/{table}").trigger(**trigger)
            .start(f"{warehouse.root}/{table}/stream") for table in tables}


def ingest_available(spark: SparkSession, source: str, warehouse: Warehouse, checkpoint: str,
                     tables: Sequence[str] = RAW_TABLES) -> dict[str, str]:
    """Append all archives that have arrived to the Raw tables; returns the tables' folders.

    Running it again resumes from the checkpoint: already ingested archives are
    not appended twice.
    """
    for query in start_archive_ingest(archive_stream(spark, source), warehouse, checkpoint, tables).values():
        query.awaitTermination()
    paths = {table: f"{warehouse.root}/{table}/stream" for table in tables}
    warehouse.publish(paths)
    return paths


def stream_locations(spark: SparkSession, source: str) -> tuple[Warehouse, str]:
    """The warehouse of streamed Raw tables and the folder of the queries' checkpoints."""
    warehouse = Warehouse.for_source(spark, source.rstrip("/") + "#stream")
    root = spark.conf.get(CHECKPOINT_CONF, None) or f"{warehouse.root}/_checkpoints"
    return warehouse, f"{root.rstrip('/')}/{warehouse.database}"


def streaming_archive_ingest(spark: SparkSession, source: str) -> DataFrame:
    """Ingest the landing table as a stream until caught up; rows appended per Raw table."""
    return count_rows(spark, ingest_available(spark, source, *stream_locations(spark, source)), "rows_loaded")
