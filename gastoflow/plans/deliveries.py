"""Silver kept current delivery by delivery, the history of its trips, and costs by year.

Every applied delivery keeps its cleaned rows, under its ``archive_id``, in the
tables of the run that applied it.  The table ``deliveries`` lists what was
applied and ``current_trips`` names the delivery that counts for each trip.  The
four Silver tables are views that pick the rows of those deliveries, so a run
writes the rows of new deliveries only and reads no more than the ids of others.

Runs are merged as they add up: ``MERGED_RUNS`` tables of one rank become one of
the next.  The views thus read few tables after any number of runs, and a row is
written again only as often as its table rises in rank.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gastoflow.functions.text import CI_COLLATION, ci, is_blank
from gastoflow.operators.collation import ci_count, ci_group, ci_sum
from gastoflow.operators.joins import bounded_broadcast
from gastoflow.operators.materialize import materialize
from gastoflow.plans.archive_jobs import LoadError
from gastoflow.plans.layers import Warehouse
from gastoflow.plans.silver import TYPERS, conform, kept_trip_rows, with_parent
from gastoflow.plans.validation import KEY_RULES, ValidationError, parsed_view, repeated_keys, row_breaches
from gastoflow.schemas import RAW_TABLES, SILVER_OF_RAW, SILVER_SCHEMAS
from gastoflow.session import new_run_id
from gastoflow.sources.archives import RECORD_SCHEMA, archive_records, fields_to_columns, path_year

#: Most deliveries whose ids are broadcast; more are joined by a shuffle.
BROADCAST_DELIVERIES = 1_000_000
#: So many tables of one rank are merged.
MERGED_RUNS = 8
SURROGATE_IDS = {"silver_pagamento": "id_pagamento", "silver_passagem": "id_passagem", "silver_trecho": "id_trecho"}


def _applied_in_order() -> Column:
    return F.struct("received_at", "archive_id")


def _folders(warehouse: Warehouse, table: str) -> list[str]:
    """The folders that hold the rows of ``table``, one for each run."""
    return [folder for name, folder in warehouse.published().folders.items() if name.startswith(f"{table}_run_")]


def _run_table(table: str, rank: int, run_id: str) -> str:
    return f"{table}_run_{rank}_{run_id}"


def merge_runs(warehouse: Warehouse) -> None:
    """Merge tables of runs until no rank has ``MERGED_RUNS`` of them.

    The merged table replaces the others in one step; their files stay.
    """
    for table in SILVER_OF_RAW.values():
        rank, of_rank = 0, lambda rank: {name: folder for name, folder in warehouse.published().folders.items()
                                         if name.startswith(_run_table(table, rank, ""))}
        while len(runs := of_rank(rank)) >= MERGED_RUNS:
            run_id, rank = new_run_id(), rank + 1
            folder = warehouse.write_version(warehouse.spark.read.parquet(*runs.values()), table, run_id)
            warehouse.publish({_run_table(table, rank, run_id): folder}, withdraw=runs)


def delivered(warehouse: Warehouse, table: str) -> DataFrame:
    """The Silver rows that any applied delivery brought, with its ``archive_id``."""
    return warehouse.spark.read.parquet(*_folders(warehouse, table))


def _records(deliveries: DataFrame) -> DataFrame:
    """Text records of all members; the delivery's id stands in for its path."""
    years = [r[0] for r in deliveries.select(path_year()).distinct().collect()]
    if "" in years:
        raise LoadError("the path of an archive names no year")
    parts = [archive_records(deliveries.where(path_year() == year).select(
        F.col("archive_id").cast("string").alias("archive_path"), "content"), RAW_TABLES, year) for year in years]
    return materialize(reduce(DataFrame.unionByName, parts, deliveries.sparkSession.createDataFrame([], RECORD_SCHEMA)))


def _clean(deliveries: DataFrame) -> dict[str, DataFrame]:
    """Silver rows of each delivery by itself, with the names of the row rules that they break."""
    records = _records(deliveries)
    rows = {t: fields_to_columns(records, t, keep=["archive_path"]).withColumn("archive_id", F.col("archive_path").cast("long"))
            for t in RAW_TABLES}
    trips = kept_trip_rows(rows["raw_viagem"])
    clean = {}
    for raw_table, table in SILVER_OF_RAW.items():
        kept = rows[raw_table].where(~is_blank("tipo_pagamento")) if raw_table == "raw_pagamento" else rows[raw_table]
        kept = trips if raw_table == "raw_viagem" else with_parent(kept, trips, same=("archive_id",))
        broken = [F.when(breach, F.lit(f"{table}.{rule}")) for rule, breach in row_breaches(raw_table).items()]
        checked = parsed_view(kept, raw_table).withColumn("broken", F.array_compact(F.array(*broken)))
        carry = ("archive_id", "broken")
        clean[table] = conform(TYPERS[table](checked, carry), table, carry)
    return clean


def _broken_rules(clean: dict[str, DataFrame]) -> DataFrame:
    """``archive_id`` and ``rule`` of every breach in written Silver rows."""
    parts = [rows.select("archive_id", F.explode("broken").alias("rule")) for rows in clean.values()]
    parts += [repeated_keys(clean[table], table, within=("archive_id",)).select("archive_id", F.lit(f"{table}.{rule}").alias("rule"))
              for table, (rule, _) in KEY_RULES.items()]
    return reduce(DataFrame.unionByName, parts)


def _current_trips(applied: DataFrame, trips: DataFrame) -> DataFrame:
    """For each trip, the last applied of the deliveries that hold it and are their path's newest."""
    newest = applied.groupBy("archive_path").agg(F.max(_applied_in_order()).alias("newest")).select("newest.*")
    per_spelling = trips.select("archive_id", "id_viagem").join(bounded_broadcast(newest, BROADCAST_DELIVERIES), "archive_id") \
        .groupBy("id_viagem").agg(F.max(_applied_in_order()).alias("last"))
    return per_spelling.groupBy(ci("id_viagem").alias("trip")).agg(
        F.max_by("id_viagem", "last").alias("id_viagem"), F.max("last").alias("last")) \
        .select("id_viagem", "last.archive_id")


def _define_silver(warehouse: Warehouse) -> None:
    """Create the four Silver views over the published folders."""
    current = warehouse.published().folders["current_trips"]
    same_trip = f"collate(r.id_viagem, '{CI_COLLATION}') = collate(c.id_viagem, '{CI_COLLATION}')"
    for table in SILVER_OF_RAW.values():
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{folder}`" for folder in _folders(warehouse, table))
        warehouse.spark.sql(
            f"CREATE OR REPLACE VIEW {warehouse.qualified(table)} AS SELECT r.* FROM ({rows}) r "
            f"LEFT SEMI JOIN parquet.`{current}` c ON r.archive_id = c.archive_id AND {same_trip}")


def apply_deliveries(deliveries: DataFrame, warehouse: Warehouse) -> None:
    """Bring the stored Silver tables up to date with all deliveries not applied yet.

    A delivery replaces what earlier ones of its ``archive_path`` brought.  One that
    breaks a Silver rule stops the run with ``ValidationError``; those before it
    stay applied.  An archive that cannot be read stops it before any is applied.
    """
    spark, known = deliveries.sparkSession, warehouse.exists("deliveries")
    columns = ["archive_id", "archive_path", "received_at"]
    applied = warehouse.table("deliveries") if known else deliveries.select(columns).limit(0)
    pending = deliveries.join(applied.select("archive_id"), "archive_id", "left_anti")
    if known and pending.isEmpty():
        return _define_silver(warehouse)

    run_id, paths = new_run_id(), {}
    for table, rows in _clean(pending).items():
        if known and table in SURROGATE_IDS:
            key = SURROGATE_IDS[table]
            last = delivered(warehouse, table).agg(F.max(key)).first()[0]
            rows = rows.withColumn(key, F.col(key) + F.lit(0 if last is None else last + 1))
        paths[_run_table(table, 0, run_id)] = warehouse.write_version(rows, table, run_id)
    written = {table: spark.read.parquet(paths[_run_table(table, 0, run_id)]) for table in SILVER_OF_RAW.values()}
    broken = _broken_rules(written).join(pending.select(columns), "archive_id").orderBy("received_at", "archive_id", "rule").first()
    if broken:
        time, same_time = F.lit(broken["received_at"]), F.col("archive_id") < broken["archive_id"]
        apply_deliveries(pending.where((F.col("received_at") < time) | (F.col("received_at") == time) & same_time), warehouse)
        raise ValidationError(f"delivery {broken['archive_id']} of {broken['archive_path']} breaks {broken['rule']}")

    applied = applied.unionByName(pending.select(columns))
    trips = written["silver_viagem"]
    if known:
        trips = trips.unionByName(delivered(warehouse, "silver_viagem"))
    paths["deliveries"] = warehouse.write_version(applied, "deliveries", run_id)
    paths["current_trips"] = warehouse.write_version(_current_trips(applied, trips), "current_trips", run_id)
    warehouse.publish(paths)
    merge_runs(warehouse)
    _define_silver(warehouse)


def current_trips_of(warehouse: Warehouse) -> DataFrame:
    """The current trips with the path of their delivery."""
    paths = warehouse.table("deliveries").select("archive_id", "archive_path")
    return warehouse.table("silver_viagem").join(bounded_broadcast(paths, BROADCAST_DELIVERIES), "archive_id")


def trip_contents_of(warehouse: Warehouse) -> DataFrame:
    """Every current trip with its payments, tickets and legs counted.

    Child rows are counted per delivery and id before they meet the trips.
    """
    counted = {"silver_pagamento": "qtd_pagamentos", "silver_passagem": "qtd_passagens", "silver_trecho": "qtd_trechos"}
    parts = [delivered(warehouse, table).groupBy("archive_id", "id_viagem").agg(
        F.count(F.lit(1)).alias(name), *([F.sum("valor").alias("total_pago")] if table == "silver_pagamento" else []))
        for table, name in counted.items()]
    sums = [*counted.values(), "total_pago"]
    children = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) \
        .groupBy(F.col("archive_id").alias("delivery"), ci("id_viagem").alias("trip")).agg(*[F.sum(c).alias(c) for c in sums])
    trips = current_trips_of(warehouse)
    kinds = {"total_pago": "decimal(20,2)"}
    count = {c: F.coalesce(c, F.lit(0)).cast(kinds.get(c, "bigint")).alias(c) for c in sums}
    return trips.join(children, (F.col("archive_id") == F.col("delivery")) & (ci("id_viagem") == F.col("trip")), "left").select(
        "id_viagem", "archive_path", "valor_total", count["qtd_pagamentos"], count["total_pago"],
        count["qtd_passagens"], count["qtd_trechos"])


def path_month(path: str = "archive_path") -> Column:
    """The first day of the month of an archive, read from its path ``.../YYYY/MM/...``."""
    return F.to_date(F.regexp_extract(path, r"(?:^|/)(\d{4}/\d{2})/", 1), "yyyy/MM")


def _trip_states(applied: DataFrame, trips: DataFrame) -> DataFrame:
    """What was known of each trip (``of_trip``) from each moment (``since``) on which it may have changed.

    ``applied`` lists the deliveries and ``trips`` holds the trips of each.  A
    delivery holds from its arrival to that of the next one of its path.
    """
    next_of_path = F.lead("received_at").over(Window.partitionBy("archive_path").orderBy("received_at", "archive_id"))
    spans = applied.select("archive_id", "received_at", path_month().alias("mes"), next_of_path.alias("until")) \
        .where("until IS NULL OR until > received_at")
    content = F.sha2(F.to_json(F.struct(*SILVER_SCHEMAS["silver_viagem"].names)), 256)
    held = trips.select("archive_id", ci("id_viagem").alias("trip"), content.alias("content"), "id_viagem", "situacao", "valor_total") \
        .join(bounded_broadcast(spans, BROADCAST_DELIVERIES), "archive_id") \
        .withColumn("state", F.struct("content", "id_viagem", "situacao", "valor_total", "mes"))
    moments = held.select(F.col("trip").alias("of_trip"), F.explode(F.array_compact(F.array("received_at", "until"))).alias("since")).distinct()
    # at each moment the last applied delivery that still holds counts; without one the trip is absent
    return moments.join(held, (F.col("of_trip") == F.col("trip")) & (F.col("received_at") <= F.col("since"))
                        & (F.col("until").isNull() | (F.col("since") < F.col("until"))), "left") \
        .groupBy("of_trip", "since").agg(F.max_by("state", _applied_in_order()).alias("state"))


def cost_posting_triangle_of(applied: DataFrame, trips: DataFrame) -> DataFrame:
    """What was known of each month's trips at the end of that month and of every later one.

    A trip counts from the month in which it became known as it was to that in
    which this changed: one entry adds it, another takes it away, and entries are
    summed per month before they are added up in time.
    """
    states = _trip_states(applied, trips).withColumn(
        "until", F.lead("since").over(Window.partitionBy("of_trip").orderBy("since"))).where("state IS NOT NULL")
    # null while the state still holds
    month = lambda time: F.when(F.col(time).isNotNull(), F.greatest(F.trunc(time, "MM"), "state.mes"))
    entry = lambda time, sign: F.struct(month(time).alias("month"), F.lit(sign).alias("sign"))
    entries = states.select("state.mes", "state.valor_total", F.inline(F.array(entry("since", 1), entry("until", -1)))) \
        .where("month IS NOT NULL").groupBy("mes", "month").agg(
            F.sum("sign").alias("n"), F.sum(F.col("sign") * F.col("valor_total")).alias("cost"),
            F.sum(F.when(F.col("valor_total") == 0, F.col("sign")).otherwise(0)).alias("free"))
    newest = applied.agg(F.trunc(F.max("received_at"), "MM").alias("newest"))
    months = applied.select(path_month().alias("mes")).distinct().join(F.broadcast(newest), F.col("mes") <= F.col("newest")) \
        .select("mes", F.posexplode(F.expr("sequence(mes, newest, interval 1 month)")).alias("idade", "month"))
    so_far = Window.partitionBy("mes").orderBy("idade")
    known = lambda name, kind: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast(kind)
    rows = months.join(entries, ["mes", "month"], "left").select(
        "mes", "idade", known("n", "bigint").alias("qtd_viagens"), known("cost", "decimal(22,2)").alias("custo_conhecido"),
        known("free", "bigint").alias("qtd_custo_zero"))
    final = F.max_by("custo_conhecido", "idade").over(Window.partitionBy("mes")).cast("double")
    return rows.withColumn("parcela", F.when(final != 0, F.col("custo_conhecido").cast("double") / final))


def trip_versions_of(applied: DataFrame, trips: DataFrame) -> DataFrame:
    """The spans of time in which a trip was present and did not change."""
    states = _trip_states(applied, trips)
    in_time = Window.partitionBy("of_trip").orderBy("since")
    changes = states.withColumn("before", F.lag("state.content").over(in_time)) \
        .where(~F.col("state.content").eqNullSafe(F.col("before"))) \
        .withColumn("valido_ate", F.lead("since").over(in_time))
    return changes.where("state IS NOT NULL").select(
        "state.id_viagem", F.row_number().over(in_time).alias("versao"), F.col("since").alias("valido_de"), "valido_ate",
        "state.situacao", "state.valor_total")


def agency_yearly_costs_of(trips: DataFrame) -> DataFrame:
    """Net cost of trips per agency and year of their ``archive_path``, with the change on the year before."""
    years = ci_group(trips.withColumn("ano", path_year().cast("int")), ["nome_orgao_superior"],
                     [ci_count("qtd_viagens"), ci_sum("valor_total", "custo_total", "decimal(22,2)")], exact_keys=["ano"])
    year_before = Window.partitionBy("nome_orgao_superior").orderBy("ano").rangeBetween(-1, -1)
    before = F.col("custo_ano_anterior")
    return years.withColumn("custo_ano_anterior", F.max("custo_total").over(year_before)).select(
        F.col("nome_orgao_superior").alias("orgao"), "ano", "qtd_viagens", "custo_total", "custo_ano_anterior",
        F.when(before != 0, (F.col("custo_total") - before).cast("double") / before.cast("double")).alias("variacao"))


# -- jobs over a source folder ------------------------------------------------

def _up_to_date(spark: SparkSession, source: str) -> Warehouse:
    source = source.rstrip("/")
    warehouse = Warehouse.for_source(spark, f"{source}#deliveries")
    apply_deliveries(spark.read.parquet(f"{source}/landing_history.parquet"), warehouse)
    return warehouse


def incremental_silver_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Apply new deliveries to the stored Silver tables; returns every current trip and its contents."""
    return trip_contents_of(_up_to_date(spark, source))


def trip_version_history(spark: SparkSession, source: str) -> DataFrame:
    """When the costs and other data of each trip were posted, corrected or withdrawn."""
    warehouse = _up_to_date(spark, source)
    return trip_versions_of(warehouse.table("deliveries"), delivered(warehouse, "silver_viagem"))


def cost_posting_triangle(spark: SparkSession, source: str) -> DataFrame:
    """How complete the costs of each month were after 0, 1, 2, ... months."""
    warehouse = _up_to_date(spark, source)
    return cost_posting_triangle_of(warehouse.table("deliveries"), delivered(warehouse, "silver_viagem"))


def agency_yearly_costs(spark: SparkSession, source: str) -> DataFrame:
    """Net trip cost per parent agency and year, and its change on the year before."""
    return agency_yearly_costs_of(current_trips_of(_up_to_date(spark, source)))
