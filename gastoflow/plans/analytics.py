"""Analytic reports over Silver: agencies, travellers, legs, tickets and payments.

Conventions shared by every report:

* agencies, states, modes, cities and other names are grouped under the
  case-, accent- and trailing-space-blind collation and shown as the group's
  smallest spelling in code-point order (``gastoflow.operators.collation``);
* trips and their children join on ``id_viagem`` under the same collation;
* money is summed exactly as decimals and means are rounded half up.

Child tables are pre-aggregated on the exact trip id before they meet the trip
table, so a trip that owns a large share of the legs collapses to one row per
task before any shuffle.  Reports that join children to their trip take the
typed children before the orphan filter: the join to trips drops orphans by
itself, which saves a full shuffle of the child table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gastoflow.functions.text import ci, clean_text, strip_spaces
from gastoflow.operators.collation import ci_count, ci_group, ci_max, ci_sum, canonicalize
from gastoflow.operators.explode import explode_list
from gastoflow.operators.intervals import overlapping_pairs
from gastoflow.operators.joins import bounded_broadcast
from gastoflow.operators.ranking import top_k
from gastoflow.plans.questions import exact_mean, kept_partials, payments_with_trip
from gastoflow.plans.silver import Feed, with_parent

AGENCY = "nome_orgao_superior"


def _trip_key(trips: DataFrame) -> DataFrame:
    return trips.select(F.col("id_viagem").alias("__trip_id"), *[c for c in trips.columns
                                                                 if c != "id_viagem"])


def attach_trip(child: DataFrame, trips: DataFrame, how: str = "inner") -> DataFrame:
    """Join child rows to their trip; the trip's columns come along (trip id as ``__trip_id``)."""
    t = _trip_key(trips)
    clash = [c for c in t.columns if c in child.columns and c != "__trip_id"]
    for c in clash:
        t = t.withColumnRenamed(c, f"trip_{c}")
    return child.join(t, ci(child["id_viagem"]) == ci(t["__trip_id"]), how)


# -- agency reports ----------------------------------------------------------

def agency_cost_reconciliation_of(trips: DataFrame, payments: DataFrame) -> DataFrame:
    trip_side = ci_group(trips, [AGENCY], [
        ci_count("qtd_viagens"),
        ci_sum("valor_total", "custo_viagens", "decimal(22,2)"),
    ])
    pay_side = ci_group(payments_with_trip(trips, payments), [AGENCY], [
        ci_count("qtd_pagamentos"),
        ci_sum("valor", "total_pago", "decimal(20,2)"),
    ]).withColumnRenamed(AGENCY, "__pay_agency")
    joined = trip_side.join(pay_side, ci(trip_side[AGENCY]) == ci(pay_side["__pay_agency"]), "left")
    total_pago = F.coalesce(F.col("total_pago"), F.lit(0)).cast("decimal(20,2)")
    return joined.select(
        F.col(AGENCY).alias("orgao"), "qtd_viagens", "custo_viagens",
        F.coalesce(F.col("qtd_pagamentos"), F.lit(0)).cast("bigint").alias("qtd_pagamentos"),
        total_pago.alias("total_pago"),
        (total_pago - F.col("custo_viagens")).cast("decimal(23,2)").alias("diferenca"),
    )


def agency_cumulative_spend_of(trips: DataFrame) -> DataFrame:
    daily = ci_group(trips.where(F.col("data_inicio").isNotNull()), [AGENCY],
                     [ci_sum("valor_total", "custo_dia", "decimal(22,2)")],
                     exact_keys=["data_inicio"])
    # one window partition per agency over its start days: bounded by the calendar
    running = Window.partitionBy(AGENCY).orderBy("data_inicio") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        F.col(AGENCY).alias("orgao"), F.col("data_inicio").alias("dia"), "custo_dia",
        F.sum("custo_dia").over(running).cast("decimal(22,2)").alias("custo_acumulado"))


def agency_duration_stats_of(trips: DataFrame) -> DataFrame:
    d = F.col("duracao_dias")
    grouped = ci_group(trips, [AGENCY], [
        ci_count("qtd_com_duracao", d),
        ci_count("qtd_sem_duracao", F.when(d.isNull(), F.lit(1))),
        ci_sum(d.cast("bigint"), "soma"),
        ci_max(d, "duracao_max"),
        ci_count("qtd_negativas", F.when(d < 0, F.lit(1))),
    ])
    return grouped.select(
        F.col(AGENCY).alias("orgao"), "qtd_com_duracao", "qtd_sem_duracao",
        (F.col("soma").cast("double") / F.nullif(F.col("qtd_com_duracao"), F.lit(0)))
        .alias("duracao_media"),
        F.col("duracao_max").cast("int").alias("duracao_max"), "qtd_negativas")


def agency_monthly_costs_of(trips: DataFrame) -> DataFrame:
    monthly = ci_group(
        trips.where(F.col("data_inicio").isNotNull())
             .withColumn("mes", F.trunc("data_inicio", "month")),
        [AGENCY], [ci_count("qtd_viagens"), ci_sum("valor_total", "custo_total", "decimal(22,2)")],
        exact_keys=["mes"])
    by_month = Window.partitionBy("mes").orderBy(F.desc("custo_total"))
    return monthly.select(F.col(AGENCY).alias("orgao"), "mes", "qtd_viagens", "custo_total",
                          F.rank().over(by_month).cast("int").alias("posicao"))


def agency_name_variants_of(trips: DataFrame) -> DataFrame:
    spellings = trips.groupBy(F.col(AGENCY).alias("spelling")).agg(F.count(F.lit(1)).alias("trips"))
    group = Window.partitionBy(ci("spelling"))
    return spellings.select(
        F.min("spelling").over(group).alias("orgao"), "spelling", "trips",
        F.count(F.lit(1)).over(group).cast("int").alias("variants"))


def early_start_trips_of(trips: DataFrame, period_start: str = "2025-01-01") -> DataFrame:
    early = trips.where(F.col("data_inicio") < F.lit(dt.date.fromisoformat(period_start)))
    grouped = ci_group(early.withColumn("mes", F.trunc("data_inicio", "month")), [AGENCY],
                       [ci_count("qtd_viagens"), ci_sum("valor_total", "custo_total", "decimal(22,2)")],
                       exact_keys=["mes"])
    return grouped.select(F.col(AGENCY).alias("orgao"), "mes", "qtd_viagens", "custo_total")


def refund_rate_by_agency_of(trips: DataFrame) -> DataFrame:
    z = F.lit(0)
    gross = (F.coalesce("valor_diarias", z) + F.coalesce("valor_passagens", z)
             + F.coalesce("valor_outros_gastos", z))
    grouped = ci_group(trips, [AGENCY], [
        ci_sum(gross, "bruto", "decimal(22,2)"),
        ci_sum(F.coalesce("valor_devolucao", z), "devolvido", "decimal(20,2)"),
    ])
    return grouped.select(
        F.col(AGENCY).alias("orgao"), "bruto", "devolvido",
        F.when(F.col("bruto") != 0, F.col("devolvido").cast("double") / F.col("bruto").cast("double"))
        .alias("taxa"))


def urgent_trip_share_of(trips: DataFrame) -> DataFrame:
    # the flag is compared after a first exact-spelling aggregate, on few rows
    flags = trips.groupBy(AGENCY, "viagem_urgente").agg(F.count(F.lit(1)).alias("n"))
    urgent = ci(F.col("viagem_urgente")) == ci(F.lit("SIM"))
    grouped = ci_group(flags, [AGENCY], [
        ci_sum("n", "qtd_viagens", "bigint"),
        ci_sum(F.when(urgent, F.col("n")).otherwise(F.lit(0)), "qtd_urgentes", "bigint"),
    ])
    return grouped.select(F.col(AGENCY).alias("orgao"), "qtd_viagens", "qtd_urgentes",
                          (F.col("qtd_urgentes") / F.col("qtd_viagens")).alias("share"))


def trip_status_summary_of(trips: DataFrame) -> DataFrame:
    return ci_group(trips, ["situacao"], [
        ci_count("qtd_viagens"),
        ci_sum("valor_total", "custo_total", "decimal(22,2)"),
        ci_count("qtd_custo_zero", F.when(F.col("valor_total") == 0, F.lit(1))),
    ])


def cost_by_job_title_of(trips: DataFrame) -> DataFrame:
    grouped = ci_group(trips, ["cargo"], [
        ci_count("qtd_viagens"),
        ci_sum("valor_total", "custo_total", "decimal(22,2)"),
    ])
    return grouped.select("cargo", "qtd_viagens", "custo_total",
                          exact_mean("custo_total", "qtd_viagens", 6, 16).alias("custo_medio"))


def top_travellers_by_cost_of(trips: DataFrame, k: int = 10) -> DataFrame:
    grouped = ci_group(trips.where(F.col("nome_viajante").isNotNull()), ["nome_viajante"], [
        ci_count("qtd_viagens"),
        ci_sum("valor_total", "custo_total", "decimal(22,2)"),
    ])
    return top_k(grouped, [F.desc("custo_total"), F.asc("nome_viajante")], k)


def trip_cost_outliers_of(trips: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Trips more than ``threshold`` population standard deviations above their agency mean.

    Agencies are canonicalised first (a small, size-checked spelling map), so
    the statistics are an ordinary hash aggregate.  Its result (one row per
    agency) is broadcast back to the trips after a count, so the agency that
    holds a large share of the trips is never gathered into one task.
    """
    t = canonicalize(trips.select("id_viagem", AGENCY, "valor_total"), [AGENCY])
    stats = bounded_broadcast(
        t.groupBy(AGENCY).agg(F.avg(F.col("valor_total").cast("double")).alias("media"),
                              F.stddev_pop(F.col("valor_total").cast("double")).alias("desvio")),
        2_000_000)
    z = (F.col("valor_total").cast("double") - F.col("media")) / F.col("desvio")
    return (t.join(stats, AGENCY)
             .where((F.col("desvio") > 0) & (z > threshold))
             .select("id_viagem", F.col(AGENCY).alias("orgao"), "valor_total", z.alias("z")))


# -- trips, days and destinations --------------------------------------------

def daily_trips_in_progress_of(trips: DataFrame) -> DataFrame:
    """Trips under way per calendar day, from +1/-1 events and a running sum.

    Each trip becomes two events (start day +1, day after the end -1); the
    events are summed per day, so the running sum runs over one row per
    calendar day, however many trips there are.
    """
    spans = trips.where(F.col("data_inicio").isNotNull() & F.col("data_fim").isNotNull()
                        & (F.col("data_fim") >= F.col("data_inicio")))
    events = spans.select(F.explode(F.array(
        F.struct(F.col("data_inicio").alias("dia"), F.lit(1).alias("delta")),
        F.struct(F.date_add("data_fim", 1).alias("dia"), F.lit(-1).alias("delta")),
    )).alias("e")).select("e.*")
    per_day = events.groupBy("dia").agg(F.sum("delta").alias("delta"))
    bounds = spans.agg(F.min("data_inicio").alias("lo"), F.max("data_fim").alias("hi"))
    calendar = bounds.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("dia"))
    running = Window.orderBy("dia").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(per_day, "dia", "left")
                    .select("dia", F.sum(F.coalesce("delta", F.lit(0))).over(running)
                            .cast("bigint").alias("viagens_em_curso")))


def trip_destinations_exploded_of(trips: DataFrame, delimiter: str = ",") -> DataFrame:
    return explode_list(trips.where(F.col("destinos").isNotNull()), "destinos", delimiter,
                        keep=["id_viagem"], position="posicao", value="destino")


def destination_city_costs_of(trips: DataFrame, delimiter: str = ",") -> DataFrame:
    exploded = explode_list(trips.where(F.col("destinos").isNotNull()), "destinos", delimiter,
                            keep=["id_viagem", "valor_total"], position="posicao",
                            value="destino")
    canon = canonicalize(exploded, ["destino"])
    per_trip = canon.groupBy("destino", "id_viagem").agg(
        F.count(F.lit(1)).alias("mentions"), F.first("valor_total").alias("valor_total"))
    grouped = per_trip.groupBy("destino").agg(
        F.count(F.lit(1)).alias("trips"), F.sum("mentions").cast("bigint").alias("mentions"),
        F.sum("valor_total").cast("decimal(22,2)").alias("soma"))
    return grouped.select("destino", "trips", "mentions",
                          exact_mean("soma", "trips", 6, 16).alias("custo_medio"))


def traveller_overlapping_trips_of(trips: DataFrame) -> DataFrame:
    spans = trips.where(F.col("nome_viajante").isNotNull() & F.col("data_inicio").isNotNull()
                        & F.col("data_fim").isNotNull() & (F.col("data_fim") >= F.col("data_inicio")))
    pairs = overlapping_pairs(spans.select("id_viagem", "nome_viajante", "data_inicio", "data_fim"),
                              key="nome_viajante", id_col="id_viagem",
                              start="data_inicio", end="data_fim")
    return pairs.select(
        F.least("a_nome_viajante", "b_nome_viajante").alias("nome_viajante"),
        F.least("a_id_viagem", "b_id_viagem").alias("id_viagem_a"),
        F.greatest("a_id_viagem", "b_id_viagem").alias("id_viagem_b"),
        (F.datediff(F.least("a_data_fim", "b_data_fim"),
                    F.greatest("a_data_inicio", "b_data_inicio")) + 1).cast("int").alias("dias_comuns"))


def unpaid_trips_of(trips: DataFrame, payments: DataFrame) -> DataFrame:
    paid = payments.select(F.col("id_viagem").alias("__paid_id"))
    positive = trips.where(F.col("valor_total") > 0)
    return positive.join(paid, ci(positive["id_viagem"]) == ci(paid["__paid_id"]), "left_anti") \
        .select("id_viagem", AGENCY, "data_inicio", "valor_total")


# -- legs --------------------------------------------------------------------

def legs_per_trip(trips: DataFrame, legs: DataFrame, value: str | None = None) -> DataFrame:
    """Per kept trip (exact stored id): leg count and optional exact sum of ``value``.

    Legs are first aggregated on their exact id (map-side partial aggregation
    collapses a hot trip), then joined to trips under the collation and summed
    again per trip, because several id spellings can name one trip.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if value:
        aggs.append(F.sum(value).alias("s"))
    per_id = legs.groupBy("id_viagem").agg(*aggs)
    t = trips.select(F.col("id_viagem").alias("trip_id"))
    joined = t.join(per_id, ci(t["trip_id"]) == ci(per_id["id_viagem"]), "left")
    out = [F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("qtd_trechos"),
           F.count("id_viagem").alias("matched_ids")]
    if value:
        out.append(F.sum("s").alias("soma"))
    return joined.groupBy("trip_id").agg(*out)


def trip_leg_counts_of(trips: DataFrame, legs: DataFrame) -> DataFrame:
    per_trip = legs_per_trip(trips, legs)
    return per_trip.groupBy("qtd_trechos").agg(F.count(F.lit(1)).alias("qtd_viagens"))


def leg_per_diem_rate_of(trips: DataFrame, legs: DataFrame) -> DataFrame:
    per_trip = legs_per_trip(trips, legs, "numero_diarias").where(F.col("matched_ids") > 0)
    t = trips.select(F.col("id_viagem").alias("trip_id"), "valor_diarias")
    joined = per_trip.join(t, "trip_id")
    dias = F.col("soma").cast("decimal(20,2)")
    return joined.select(
        F.col("trip_id").alias("id_viagem"), dias.alias("dias_trechos"), "valor_diarias",
        F.when(dias != 0, F.col("valor_diarias").cast("double") / dias.cast("double"))
        .alias("valor_por_dia"))


def legs_by_month_and_mode_of(legs: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    monthly = legs.where(F.col("origem_data").isNotNull()) \
        .withColumn("mes", F.trunc("origem_data", "month"))
    part = kept_partials(trips, monthly, ["meio_transporte", "mes"],
                         {"n": F.count(F.lit(1)), "d": F.sum("numero_diarias")})
    grouped = ci_group(part, ["meio_transporte"], [
        ci_sum("n", "qtd_trechos", "bigint"),
        ci_sum("d", "dias_diarias"),
    ], exact_keys=["mes"])
    return grouped.select("mes", F.col("meio_transporte").alias("meio"), "qtd_trechos",
                          F.coalesce("dias_diarias", F.lit(0)).cast("decimal(20,2)")
                          .alias("dias_diarias"))


def state_flow_matrix_of(legs: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    flows = legs.where(F.col("origem_uf").isNotNull() & F.col("destino_uf").isNotNull())
    part = kept_partials(trips, flows, ["origem_uf", "destino_uf"], {"n": F.count(F.lit(1))})
    return ci_group(part, ["origem_uf", "destino_uf"], [ci_sum("n", "qtd_trechos", "bigint")])


def international_legs_of(raw_legs: DataFrame, trips: DataFrame) -> DataFrame:
    counts = kept_partials(trips, raw_legs, ["pais_destino", "meio_transporte"], {"n": F.count(F.lit(1))})
    abroad = counts.select(strip_spaces("pais_destino").alias("pais"), clean_text("meio_transporte").alias("meio"), "n") \
        .where((F.col("pais") != "") & (ci(F.col("pais")) != ci(F.lit("Brasil"))))
    return ci_group(abroad, ["pais", "meio"], [ci_sum("n", "qtd_trechos", "bigint")])


def leg_chain_breaks_of(legs: DataFrame, bucket_size: int = 1024) -> DataFrame:
    """Consecutive legs of a trip whose endpoints do not connect.

    The successor of a leg is the leg with the next strictly higher sequence in
    its trip (among repeated sequences, the smallest origin is taken).  To keep
    one very long trip from landing in a single task, legs are windowed per
    (trip, sequence bucket); a leg with no higher sequence in its bucket takes
    the first leg of the trip's next non-empty bucket, found on the small
    per-bucket summary.
    """
    base = legs.where(F.col("sequencia_trecho").isNotNull()).select(
        "id_viagem", "sequencia_trecho", "destino_cidade", "destino_uf",
        ci(F.col("id_viagem")).alias("trip"),
        F.floor(F.col("sequencia_trecho") / bucket_size).cast("int").alias("bkt"),
        F.struct("sequencia_trecho", "origem_cidade", "origem_uf").alias("as_next"))
    # descending, so that the frame of higher sequences only ever grows
    later_in_bucket = Window.partitionBy("trip", "bkt").orderBy(F.col("sequencia_trecho").desc()) \
        .rangeBetween(Window.unboundedPreceding, -1)
    # legs may arrive partitioned by trip, which would keep a long trip in one task
    with_next = base.repartition("trip", "bkt").withColumn("nxt", F.min("as_next").over(later_in_bucket))
    heads = base.groupBy("trip", "bkt").agg(F.min("as_next").alias("head"))
    by_trip = Window.partitionBy("trip").orderBy("bkt")
    next_heads = heads.select("trip", "bkt", F.lead("head").over(by_trip).alias("next_head"))
    resolved = with_next.join(next_heads, ["trip", "bkt"]) \
        .withColumn("nxt", F.coalesce("nxt", "next_head")).where(F.col("nxt").isNotNull())

    def differs(a: str, b: str) -> Column:
        return F.col(a).isNotNull() & F.col(b).isNotNull() & (ci(F.col(a)) != ci(F.col(b)))

    breaks = resolved.where(differs("destino_cidade", "nxt.origem_cidade")
                            | differs("destino_uf", "nxt.origem_uf"))
    return breaks.select("id_viagem", "sequencia_trecho",
                         F.col("nxt.sequencia_trecho").alias("proxima_sequencia"), "destino_cidade",
                         F.col("nxt.origem_cidade").alias("proxima_origem_cidade"))


# -- tickets and payments ----------------------------------------------------

def ticket_route_fares_of(tickets: DataFrame) -> DataFrame:
    routes = tickets.where(F.col("uf_origem_ida").isNotNull() & F.col("uf_destino_ida").isNotNull())
    grouped = ci_group(routes, ["uf_origem_ida", "uf_destino_ida"], [
        ci_count("qtd_passagens"),
        ci_sum("valor_passagem", "total_tarifa"),
        ci_count("n_tarifa", "valor_passagem"),
        ci_sum("taxa_servico", "total_taxa"),
    ])
    return grouped.select(
        F.col("uf_origem_ida").alias("uf_origem"), F.col("uf_destino_ida").alias("uf_destino"),
        "qtd_passagens",
        F.coalesce("total_tarifa", F.lit(0)).cast("decimal(20,2)").alias("total_tarifa"),
        F.coalesce("total_taxa", F.lit(0)).cast("decimal(20,2)").alias("total_taxa"),
        exact_mean("total_tarifa", "n_tarifa", 6, 14).alias("tarifa_media"))


def ticket_advance_days_of(trips: DataFrame, tickets: DataFrame) -> DataFrame:
    joined = attach_trip(tickets.select("id_viagem", "data_emissao"),
                         trips.select("id_viagem", AGENCY, "data_inicio"))
    dated = joined.where(F.col("data_emissao").isNotNull() & F.col("data_inicio").isNotNull()) \
        .withColumn("antecedencia", F.datediff("data_inicio", "data_emissao"))
    grouped = ci_group(dated, [AGENCY], [
        ci_count("qtd_passagens"),
        ci_sum(F.col("antecedencia").cast("bigint"), "soma"),
        ci_count("menos_10", F.when(F.col("antecedencia") < 10, F.lit(1))),
    ])
    return grouped.select(F.col(AGENCY).alias("orgao"), "qtd_passagens",
                          (F.col("soma").cast("double") / F.col("qtd_passagens")).alias("media_dias"),
                          (F.col("menos_10") / F.col("qtd_passagens")).alias("share_menos_10"))


def payer_agency_mismatch_of(trips: DataFrame, payments: DataFrame) -> DataFrame:
    joined = payments_with_trip(trips, payments.where(F.col("nome_orgao_pagador").isNotNull()))
    # compare payer and trip agency once per distinct pair of spellings
    pairs = joined.groupBy(AGENCY, "nome_orgao_pagador").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"))
    mismatched = pairs.where(ci(F.col("nome_orgao_pagador")) != ci(F.col(AGENCY)))
    grouped = ci_group(mismatched, [AGENCY, "nome_orgao_pagador"], [
        ci_sum("n", "qtd_pagamentos", "bigint"),
        ci_sum("s", "total_pago", "decimal(20,2)"),
    ])
    return grouped.select(F.col(AGENCY).alias("orgao_viagem"),
                          F.col("nome_orgao_pagador").alias("orgao_pagador"),
                          "qtd_pagamentos", "total_pago")


PAYMENT_TYPE_COLUMNS = {"diarias": "DIÁRIAS", "passagens": "PASSAGEM", "restituicoes": "RESTITUIÇÃO"}


def payment_type_by_agency_of(trips: DataFrame, payments: DataFrame) -> DataFrame:
    joined = payments_with_trip(trips, payments)
    per_type = joined.groupBy(AGENCY, "tipo_pagamento").agg(F.sum("valor").alias("s"))
    known = [ci(F.col("tipo_pagamento")) == ci(F.lit(v)) for v in PAYMENT_TYPE_COLUMNS.values()]
    other = ~(known[0] | known[1] | known[2])
    aggs = [ci_sum(F.when(cond, F.col("s")), name) for name, cond in
            zip(PAYMENT_TYPE_COLUMNS, known)]
    aggs.append(ci_sum(F.when(other, F.col("s")), "outros"))
    grouped = ci_group(per_type, [AGENCY], aggs)
    names = [*PAYMENT_TYPE_COLUMNS, "outros"]
    return grouped.select(F.col(AGENCY).alias("orgao"),
                          *[F.coalesce(n, F.lit(0)).cast("decimal(20,2)").alias(n) for n in names])


def payments_by_paying_unit_of(payments: DataFrame) -> DataFrame:
    units = payments.where(F.col("nome_ug_pagadora").isNotNull())
    per_id = units.groupBy("nome_ug_pagadora", "id_viagem").agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor").alias("s"))
    canon = canonicalize(per_id, ["nome_ug_pagadora"])
    per_trip = canon.groupBy("nome_ug_pagadora", ci(F.col("id_viagem")).alias("trip")).agg(
        F.sum("n").alias("n"), F.sum("s").alias("s"))
    return per_trip.groupBy(F.col("nome_ug_pagadora").alias("unidade")).agg(
        F.sum("n").cast("bigint").alias("qtd_pagamentos"),
        F.sum("s").cast("decimal(20,2)").alias("total_pago"),
        F.count(F.lit(1)).alias("qtd_viagens"))


def duplicate_payment_lines_of(kept_payment_rows: DataFrame) -> DataFrame:
    from gastoflow.functions.parse import parse_amount
    cols = kept_payment_rows.columns
    groups = kept_payment_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")) \
        .where(F.col("copies") >= 2)
    return groups.select("id_viagem", "tipo_pagamento", "valor", "copies",
                         (parse_amount("valor") * (F.col("copies") - 1)).cast("decimal(20,2)")
                         .alias("excess_amount"))


# -- jobs over a source folder ------------------------------------------------

def agency_cost_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Trip net cost against payments made for those trips, per agency."""
    feed = Feed.read(spark, source)
    return agency_cost_reconciliation_of(feed.trips, feed.payments_unfiltered)


def agency_cumulative_spend(spark: SparkSession, source: str) -> DataFrame:
    """Running total of net trip cost per agency by start date."""
    return agency_cumulative_spend_of(Feed.read(spark, source).trips)


def agency_duration_stats(spark: SparkSession, source: str) -> DataFrame:
    """Trip duration statistics per agency."""
    return agency_duration_stats_of(Feed.read(spark, source).trips)


def agency_monthly_costs(spark: SparkSession, source: str) -> DataFrame:
    """Net cost per agency and start month, ranked within the month."""
    return agency_monthly_costs_of(Feed.read(spark, source).trips)


def agency_name_variants(spark: SparkSession, source: str) -> DataFrame:
    """Spellings merged into each agency group."""
    return agency_name_variants_of(Feed.read(spark, source).trips)


def early_start_trips(spark: SparkSession, source: str, period_start: str = "2025-01-01") -> DataFrame:
    """Trips that started before the extract's period, per agency and month."""
    return early_start_trips_of(Feed.read(spark, source).trips, period_start)


def refund_rate_by_agency(spark: SparkSession, source: str) -> DataFrame:
    """Refunds as a share of gross trip cost, per agency."""
    return refund_rate_by_agency_of(Feed.read(spark, source).trips)


def urgent_trip_share(spark: SparkSession, source: str) -> DataFrame:
    """Share of each agency's trips flagged urgent."""
    return urgent_trip_share_of(Feed.read(spark, source).trips)


def trip_status_summary(spark: SparkSession, source: str) -> DataFrame:
    """Trips, net cost and zero-cost trips per status."""
    return trip_status_summary_of(Feed.read(spark, source).trips)


def cost_by_job_title(spark: SparkSession, source: str) -> DataFrame:
    """Trips, total and mean net cost per job title."""
    return cost_by_job_title_of(Feed.read(spark, source).trips)


def top_travellers_by_cost(spark: SparkSession, source: str) -> DataFrame:
    """Ten travellers with the highest total net trip cost."""
    return top_travellers_by_cost_of(Feed.read(spark, source).trips)


def trip_cost_outliers(spark: SparkSession, source: str) -> DataFrame:
    """Trips more than three standard deviations above their agency's mean cost."""
    return trip_cost_outliers_of(Feed.read(spark, source).trips)


def daily_trips_in_progress(spark: SparkSession, source: str) -> DataFrame:
    """Trips under way on each calendar day."""
    return daily_trips_in_progress_of(Feed.read(spark, source).trips)


def trip_destinations_exploded(spark: SparkSession, source: str, delimiter: str = ",") -> DataFrame:
    """One row per destination named in a trip's multi-destination text."""
    return trip_destinations_exploded_of(Feed.read(spark, source).trips, delimiter)


def destination_city_costs(spark: SparkSession, source: str, delimiter: str = ",") -> DataFrame:
    """Trips and mean trip cost per single destination."""
    return destination_city_costs_of(Feed.read(spark, source).trips, delimiter)


def traveller_overlapping_trips(spark: SparkSession, source: str) -> DataFrame:
    """Pairs of one traveller's trips whose date ranges overlap."""
    return traveller_overlapping_trips_of(Feed.read(spark, source).trips)


def unpaid_trips(spark: SparkSession, source: str) -> DataFrame:
    """Trips with a positive net cost and no payment record."""
    feed = Feed.read(spark, source)
    return unpaid_trips_of(feed.trips, feed.payments_unfiltered)


def trip_leg_counts(spark: SparkSession, source: str) -> DataFrame:
    """Distribution of trips by number of legs."""
    feed = Feed.read(spark, source)
    return trip_leg_counts_of(feed.trips, feed.legs_unfiltered)


def leg_per_diem_rate(spark: SparkSession, source: str) -> DataFrame:
    """Per-diem days counted on legs against the per-diem amount paid, per trip."""
    feed = Feed.read(spark, source)
    return leg_per_diem_rate_of(feed.trips, feed.legs_unfiltered)


def legs_by_month_and_mode(spark: SparkSession, source: str) -> DataFrame:
    """Monthly leg counts and per-diem days per transport mode."""
    feed = Feed.read(spark, source)
    return legs_by_month_and_mode_of(feed.legs_unfiltered, feed.kept_trips)


def state_flow_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Leg counts between origin and destination states."""
    feed = Feed.read(spark, source)
    return state_flow_matrix_of(feed.legs_unfiltered, feed.kept_trips)


def international_legs(spark: SparkSession, source: str) -> DataFrame:
    """Legs ending abroad, per destination country and mode."""
    feed = Feed.read(spark, source)
    return international_legs_of(feed.raw.trecho, feed.kept_trips)


def leg_chain_breaks(spark: SparkSession, source: str) -> DataFrame:
    """Consecutive legs of a trip where the next does not start where the last ended."""
    feed = Feed.read(spark, source)
    # a trip's legs are kept or dropped together, so only the breaks need the check
    return with_parent(leg_chain_breaks_of(feed.legs_unfiltered), feed.kept_trips)


def ticket_route_fares(spark: SparkSession, source: str) -> DataFrame:
    """Ticket count, fares and fees per outbound state route."""
    return ticket_route_fares_of(Feed.read(spark, source).tickets)


def ticket_advance_days(spark: SparkSession, source: str) -> DataFrame:
    """How far ahead of the trip tickets are issued, per agency."""
    feed = Feed.read(spark, source)
    return ticket_advance_days_of(feed.trips, feed.tickets_unfiltered)


def payer_agency_mismatch(spark: SparkSession, source: str) -> DataFrame:
    """Payments made by an agency other than the trip's own, per agency pair."""
    feed = Feed.read(spark, source)
    return payer_agency_mismatch_of(feed.trips, feed.payments_unfiltered)


def payment_type_by_agency(spark: SparkSession, source: str) -> DataFrame:
    """Payment totals per agency, one column per payment type."""
    feed = Feed.read(spark, source)
    return payment_type_by_agency_of(feed.trips, feed.payments_unfiltered)


def payments_by_paying_unit(spark: SparkSession, source: str) -> DataFrame:
    """Payment count, total and distinct trips per paying unit."""
    return payments_by_paying_unit_of(Feed.read(spark, source).payments)


def duplicate_payment_lines(spark: SparkSession, source: str) -> DataFrame:
    """Payment lines repeated exactly in the raw feed for kept trips."""
    return duplicate_payment_lines_of(Feed.read(spark, source).kept_payments)
