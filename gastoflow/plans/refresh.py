"""Layer refresh jobs: Silver (validated, all or nothing), Gold, quarantine, full report.

Silver is built from the Raw tables, checked against every integrity rule, and
only then written; the four tables are published together by re-pointing the
catalog, so a failed run leaves the published Silver untouched.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gastoflow.plans import questions as q
from gastoflow.plans.layers import Warehouse, count_rows
from gastoflow.plans.silver import TYPERS, Feed, conform
from gastoflow.plans.validation import ValidationError, key_rule_violations, row_rule_observed
from gastoflow.schemas import SILVER_OF_RAW, SILVER_TABLES
from gastoflow.session import new_run_id
from gastoflow.sources.raw import RawTables, raw_state, read_archives, read_raw

GOLD_TABLE = "gold_pagamentos_por_orgao"
GOLD_VIEW = "vw_gold_pagamentos_por_orgao"
#: The Silver tables that Gold reads.
GOLD_SILVER = ("silver_viagem", "silver_pagamento")


def silver_refresh_from(spark: SparkSession, raw: RawTables, warehouse: Warehouse,
                        tables: Iterable[str] = SILVER_TABLES, inputs: Mapping[str, str] | None = None) -> DataFrame:
    """Build, validate and publish Silver tables; return rows written per table.

    Each table is written once to a new, unpublished version folder.  The
    row-level rules (ranges, required values, widths, conversions) are counted
    by an ``Observation`` in that same pass; the key and reference rules then
    run on the written tables, reading id columns only.  The new versions are
    published only when every rule holds; otherwise ``ValidationError`` is
    raised and the published Silver stays as it was.  Without trips among
    ``tables``, their children are checked against the published ones.
    """
    feed = Feed(raw)
    run_id = new_run_id()
    staged: dict[str, str] = {}
    observed: dict[str, Observation] = {}
    for raw_table, table in SILVER_OF_RAW.items():
        if table not in tables:
            continue
        obs = Observation(f"silver_rules_{table}_{run_id}")
        checked = row_rule_observed(feed.kept(raw_table), raw_table, obs)
        staged[table] = warehouse.write_version(conform(TYPERS[table](checked), table), table, run_id)
        observed[table] = obs
    written = {t: spark.read.parquet(p) for t, p in staged.items()}
    if "silver_viagem" not in written:
        written["silver_viagem"] = warehouse.table("silver_viagem")
    broken = [f"{t}.{rule}={n}" for t, obs in observed.items() for rule, n in obs.get.items() if n]
    broken += [f"{t}.{rule}={n}" for t, rule, n in key_rule_violations(written) if n]
    if broken:
        raise ValidationError("Silver integrity rules broken: " + ", ".join(broken))
    warehouse.publish(staged, inputs)
    return count_rows(spark, staged, "rows_written")


def silver_inputs(spark: SparkSession, source: str, tables: Iterable[str]) -> dict[str, str]:
    """What each Silver table would be built from now: its Raw files and, for children, those of the trips."""
    raw_of = {silver: raw for raw, silver in SILVER_OF_RAW.items()}
    trips = raw_state(spark, source, "raw_viagem")
    return {t: trips if t == "silver_viagem" else f"{trips} {raw_state(spark, source, raw_of[t])}" for t in tables}


def silver_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Rebuild Silver from the Raw tables of ``source`` in one validated run."""
    inputs = silver_inputs(spark, source, SILVER_TABLES)
    return silver_refresh_from(spark, read_raw(spark, source), Warehouse.for_source(spark, source), inputs=inputs)


def _catalog_silver(warehouse: Warehouse, table: str) -> str:
    return warehouse.qualified(table)


def gold_view_sql(warehouse: Warehouse) -> str:
    """The Gold aggregate as SQL over the published Silver tables (a view is stored as text)."""
    v, p = _catalog_silver(warehouse, "silver_viagem"), _catalog_silver(warehouse, "silver_pagamento")
    c = "'UNICODE_CI_AI_RTRIM'"
    return f"""
        WITH per_spelling AS (
            SELECT v.nome_orgao_superior AS orgao,
                   COUNT(p.id_pagamento) AS qtd_pagamentos,
                   SUM(p.valor) AS total_pago
            FROM {p} p
            JOIN {v} v ON collate(p.id_viagem, {c}) = collate(v.id_viagem, {c})
            GROUP BY v.nome_orgao_superior
        )
        SELECT MIN(orgao) AS orgao,
               CAST(SUM(qtd_pagamentos) AS BIGINT) AS qtd_pagamentos,
               CAST(SUM(total_pago) AS DECIMAL(20,2)) AS total_pago
        FROM per_spelling
        GROUP BY collate(orgao, {c})
    """


def publish_gold(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Write the Gold snapshot table and (re)create its always-current view."""
    gold = q.gold_payments_by_agency_of(warehouse.table("silver_viagem"),
                                        warehouse.table("silver_pagamento"))
    path = warehouse.write_version(gold, GOLD_TABLE, new_run_id())
    warehouse.publish({GOLD_TABLE: path})
    spark.sql(f"CREATE OR REPLACE VIEW {warehouse.qualified(GOLD_VIEW)} AS {gold_view_sql(warehouse)}")
    return warehouse.table(GOLD_TABLE)


def _current_silver(spark: SparkSession, source: str, tables: Iterable[str]) -> Warehouse:
    """The source's warehouse, in which the given Silver tables follow Raw as it is now.

    Only tables whose Raw files have changed since they were built are rebuilt;
    the others keep their version until the next ``silver_refresh``.
    """
    warehouse, now = Warehouse.for_source(spark, source), silver_inputs(spark, source, tables)
    built = warehouse.published().inputs
    stale = {table: state for table, state in now.items() if built.get(table) != state}
    if stale:
        silver_refresh_from(spark, read_raw(spark, source), warehouse, stale, stale)
    return warehouse


def gold_payments_by_agency(spark: SparkSession, source: str) -> DataFrame:
    """Payments per trip agency, published as a snapshot table and a view over Silver."""
    return publish_gold(spark, _current_silver(spark, source, GOLD_SILVER))


def top_paying_agencies(spark: SparkSession, source: str) -> DataFrame:
    """Ten agencies with the largest total paid, read through the Gold view."""
    warehouse = _current_silver(spark, source, GOLD_SILVER)
    if not spark.catalog.tableExists(warehouse.qualified(GOLD_VIEW)):
        publish_gold(spark, warehouse)
    return q.top_paying_agencies_of(spark.table(warehouse.qualified(GOLD_VIEW)))


# -- quarantine ----------------------------------------------------------------

def silver_quarantine_load(spark: SparkSession, source: str) -> DataFrame:
    """Load Silver without aborting; rule-breaking raw rows go to a quarantine table."""
    from gastoflow.plans.quarantine import quarantine_load
    return quarantine_load(spark, read_raw(spark, source), Warehouse.for_source(spark, source))


# -- the whole chain -------------------------------------------------------------

ANSWERS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "top_agencies_by_cost": lambda w: q.top_agencies_by_cost_of(w.table("silver_viagem")),
    "top_destinations_by_avg_cost": lambda w: q.top_destinations_by_avg_cost_of(w.table("silver_viagem")),
    "longest_trip": lambda w: q.longest_trip_of(w.table("silver_viagem")),
    "longest_paid_trips": lambda w: q.longest_paid_trips_of(w.table("silver_viagem")),
    "top_paying_agencies": lambda w: q.top_paying_agencies_of(
        w.spark.table(w.qualified(GOLD_VIEW))),
    "avg_by_payment_type": lambda w: q.avg_by_payment_type_of(w.table("silver_pagamento")),
    "legs_by_transport_mode": lambda w: q.legs_by_transport_mode_of(w.table("silver_trecho")),
    "top_destination_states": lambda w: q.top_destination_states_of(w.table("silver_trecho")),
}


def travel_report_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Archives -> Raw -> Silver -> Gold table and view -> the business answers.

    Each step starts only after the previous one succeeded; an exception stops
    the chain and later layers keep their published versions.  Each answer is
    stored as a table; the result lists the rows of each answer.
    """
    from gastoflow.plans.archive_jobs import archive_to_raw_load_into
    warehouse = Warehouse.for_source(spark, source.rstrip("/") + "#report")
    archive_to_raw_load_into(spark, read_archives(spark, source), warehouse).collect()
    raw = RawTables(*[warehouse.table(t) for t in ("raw_viagem", "raw_pagamento", "raw_passagem",
                                                    "raw_trecho")])
    silver_refresh_from(spark, raw, warehouse).collect()
    publish_gold(spark, warehouse)
    run_id = new_run_id()
    paths = {f"answer_{name}": warehouse.write_version(build(warehouse), f"answer_{name}", run_id)
             for name, build in ANSWERS.items()}
    warehouse.publish(paths)
    parts = [spark.read.parquet(p).select(F.lit(t[len("answer_"):]).alias("question"))
             for t, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    counted = out.groupBy("question").agg(F.count(F.lit(1)).alias("answer_rows"))
    names = spark.createDataFrame([(n,) for n in ANSWERS], "question string")
    return names.join(counted, "question", "left").select(
        "question", F.coalesce("answer_rows", F.lit(0)).cast("bigint").alias("answer_rows"))


