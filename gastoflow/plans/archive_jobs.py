"""Jobs over delivered archives: Raw load, leg records, delivery log, trip merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.functions.text import ci
from gastoflow.operators.materialize import materialize
from gastoflow.plans.layers import Warehouse, count_rows
from gastoflow.plans.silver import kept_trip_rows, type_trips
from gastoflow.plans.validation import width_violations_in
from gastoflow.schemas import RAW_TABLES, SILVER_SCHEMAS
from gastoflow.session import new_run_id
from gastoflow.sources.archives import (
    archive_records,
    fields_to_columns,
    first_copies,
    path_year,
)
from gastoflow.sources.raw import read_archives


class LoadError(RuntimeError):
    """The archive load found a value that does not fit the Raw layer."""


def raw_tables_from_archives(archives: DataFrame, spark: SparkSession, tables=RAW_TABLES,
                             year: int | str = 2025) -> dict[str, DataFrame]:
    """The Raw tables held in the archives, which must hold each path once.

    Members are decoded once into a generic record set that is materialised,
    so the four projections re-read stored records instead of unzipping again.
    """
    # one archive per task while archives are few; never more tasks than a few waves
    parallelism = spark.sparkContext.defaultParallelism
    tasks = max(1, min(archives.count(), 8 * parallelism))
    records = materialize(archive_records(archives, tables, year, partitions=tasks))
    return {t: fields_to_columns(records, t) for t in tables}


def require_widths(frames: dict[str, DataFrame]) -> None:
    """Raise ``LoadError`` if a value is wider than its Raw column."""
    too_wide = None
    for table, df in frames.items():
        v = width_violations_in(df, table).limit(1)
        too_wide = v if too_wide is None else too_wide.unionByName(v)
    bad = too_wide.collect()
    if bad:
        r = bad[0]
        raise LoadError(f"{r['table_name']}.{r['column_name']} of trip {r['id_viagem']!r} "
                        f"is {r['length']} characters, over its width")


def archive_to_raw_load_into(spark: SparkSession, archives: DataFrame,
                             warehouse: Warehouse, year: int | str = 2025) -> DataFrame:
    """Replace the four Raw tables with the archives' contents; report rows loaded.

    Fails (and publishes nothing) on a missing member, an over-long record or
    a value wider than its Raw column.
    """
    frames = raw_tables_from_archives(first_copies(archives), spark, year=year)
    require_widths(frames)
    run_id = new_run_id()
    paths = {t: warehouse.write_version(df, t, run_id) for t, df in frames.items()}
    warehouse.publish(paths)
    return count_rows(spark, paths, "rows_loaded")


def archive_to_raw_load(spark: SparkSession, source: str, year: int | str = 2025) -> DataFrame:
    """Unpack delivered archives of one year into the four Raw tables (full refresh)."""
    warehouse = Warehouse.for_source(spark, source)
    return archive_to_raw_load_into(spark, read_archives(spark, source), warehouse, year)


def yearly_archive_load_into(spark: SparkSession, archives: DataFrame, warehouse: Warehouse,
                             years: Sequence[int] | None = None) -> DataFrame:
    """Load the newest delivery of every archive of ``years`` (default: all delivered).

    Every year of a Raw table is stored by itself, with its ``ano``, so a load
    replaces the rows of its years and no others; the views ``raw_viagem`` and so
    on show all years together.  A failed load changes nothing.
    """
    newest = first_copies(archives, newest=True).withColumn("ano", path_year().cast("int"))
    delivered = [r["ano"] for r in newest.select("ano").distinct().orderBy("ano").collect()]
    if None in delivered:
        raise LoadError("the path of an archive names no year")
    run_id, paths = new_run_id(), {}
    for year in (y for y in delivered if years is None or y in years):
        frames = raw_tables_from_archives(newest.where(F.col("ano") == year), spark, year=year)
        require_widths(frames)
        for table, df in frames.items():
            name = f"{table}_{year}"
            paths[name] = warehouse.write_version(df.withColumn("ano", F.lit(year)), name, run_id)
    if not paths:
        return spark.createDataFrame([], "ano int, table_name string, rows_loaded long")
    warehouse.publish(paths)
    stored = warehouse.published().folders
    for table in RAW_TABLES:
        parts = " UNION ALL ".join(f"SELECT * FROM {warehouse.qualified(name)}" for name in sorted(stored)
                                   if name.startswith(f"{table}_"))
        spark.sql(f"CREATE OR REPLACE VIEW {warehouse.qualified(table)} AS {parts}")
    name = F.col("table_name")
    return count_rows(spark, paths, "rows_loaded").select(
        F.regexp_extract(name, r"_(\d+)$", 1).cast("int").alias("ano"),
        F.regexp_replace(name, r"_\d+$", "").alias("table_name"), "rows_loaded")


def yearly_archive_load(spark: SparkSession, source: str, years: Sequence[int] | None = None) -> DataFrame:
    """Load the archive history of any or all years into the four Raw tables."""
    archives = spark.read.parquet(f"{source.rstrip('/')}/landing_history.parquet")
    return yearly_archive_load_into(spark, archives, Warehouse.for_source(spark, source.rstrip("/") + "#years"), years)


def archive_leg_rows(spark: SparkSession, source: str, year: int | str = 2025) -> DataFrame:
    """Leg records of every distinct archive, tagged with the archive path."""
    archives = read_archives(spark, source)
    records = archive_records(first_copies(archives), ["raw_trecho"], year)
    return fields_to_columns(records, "raw_trecho", keep=["archive_path"])


def archive_delivery_log_of(archives: DataFrame) -> DataFrame:
    month = F.regexp_extract("archive_path", r"landing/(\d{4})/(\d{2})/", 0)
    batch_month = F.to_date(F.regexp_extract(month, r"(\d{4})/(\d{2})", 0), "yyyy/MM")
    log = archives.groupBy("archive_path").agg(
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"))
    return log.select(
        "archive_path", batch_month.alias("batch_month"), "first_received_at", "last_received_at",
        "deliveries",
        F.datediff(F.to_date("first_received_at"), F.add_months(batch_month, 1)).cast("int")
        .alias("days_after_month"))


def archive_delivery_log(spark: SparkSession, source: str) -> DataFrame:
    """Per archive path: batch month, first and last arrival, copies received."""
    return archive_delivery_log_of(read_archives(spark, source))


# -- trip merge ----------------------------------------------------------------

UPSERT_COLUMNS = ["id_viagem", "nome_orgao_superior", "data_inicio", "data_fim", "destinos",
                  "valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos",
                  "valor_total", "duracao_dias"]


def batch_order(archives: DataFrame) -> DataFrame:
    """Batches (paths) with their apply order: first arrival, then smaller archive id."""
    firsts = archives.groupBy("archive_path").agg(
        F.min(F.struct("received_at", "archive_id")).alias("first"))
    return firsts.select("archive_path", F.col("first.received_at").alias("batch_received_at"),
                         F.col("first.archive_id").alias("batch_archive_id"))


def trips_of_batches(archives: DataFrame) -> DataFrame:
    """Cleaned trips of every batch, tagged with the batch path and its order key."""
    records = archive_records(first_copies(archives), ["raw_viagem"])
    raw = fields_to_columns(records, "raw_viagem", keep=["archive_path"])
    typed = type_trips(kept_trip_rows(raw), carry=("archive_path",))
    trips = typed.select("archive_path", *[
        F.col(f.name).cast(f.dataType).alias(f.name)
        for f in SILVER_SCHEMAS["silver_viagem"].fields if f.name in UPSERT_COLUMNS])
    return trips.join(batch_order(archives), "archive_path")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per trip (ids compared under the collation), the version of the latest batch.

    ``max_by`` is re-aggregable, so the choice is made in two steps: a hash
    aggregate on the exact id, then a merge on the collated id over one row
    per id spelling.
    """
    payload = F.struct(*UPSERT_COLUMNS, "archive_path", "batch_received_at", "batch_archive_id")
    order = F.struct("batch_received_at", "batch_archive_id")
    per_spelling = versions.groupBy("id_viagem").agg(
        F.max_by(F.struct(order.alias("o"), payload.alias("p")), order).alias("v"))
    merged = per_spelling.groupBy(ci(F.col("id_viagem")).alias("__id")).agg(
        F.max_by("v", F.col("v.o")).alias("v"))
    return merged.select("v.p.*")


def archive_trip_upsert_into(spark: SparkSession, archives: DataFrame,
                             warehouse: Warehouse) -> DataFrame:
    """Merge every not yet applied batch into the stored trips; return the merged trips.

    The store keeps each trip's batch order key, and pending batches are merged
    with it by ``latest_versions``.  Applying several batches in one run or one
    per run gives the same store, and re-applying a batch changes nothing,
    because the newest version of a trip always wins.  A ledger of applied
    batches is published with the store, so a stopped run resumes at the next
    unapplied batch.
    """
    store, ledger = "silver_viagem_merged", "trip_merge_ledger"
    order = batch_order(archives)
    if warehouse.exists(ledger):
        pending = order.join(warehouse.table(ledger).select("archive_path"), "archive_path",
                             "left_anti")
    else:
        pending = order
    if not pending.isEmpty():
        batches = archives.join(pending.select("archive_path"), "archive_path", "left_semi")
        versions = trips_of_batches(batches)
        if warehouse.exists(store):
            versions = warehouse.table(store).unionByName(versions)
        merged = latest_versions(versions)
        applied = pending if not warehouse.exists(ledger) else \
            warehouse.table(ledger).unionByName(pending)
        run_id = new_run_id()
        paths = {store: warehouse.write_version(merged, store, run_id),
                 ledger: warehouse.write_version(applied, ledger, run_id)}
        warehouse.publish(paths)
    return warehouse.table(store).select(*UPSERT_COLUMNS, "archive_path")


def archive_trip_upsert(spark: SparkSession, source: str) -> DataFrame:
    """Merge archive batches into stored trips in arrival order, newest version winning."""
    warehouse = Warehouse.for_source(spark, source)
    return archive_trip_upsert_into(spark, read_archives(spark, source), warehouse)
