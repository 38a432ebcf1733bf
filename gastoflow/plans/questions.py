"""The Gold payments-by-agency aggregate and the seven business questions.

Each question is a function of Silver frames (``*_of``) plus a job over a
source folder.  Rankings break ties on the shown key in code-point order, and
every top-k stays a ``limit`` in the plan so Spark runs it as
``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.functions.fmt import brl_currency, day_label
from gastoflow.functions.text import ci
from gastoflow.operators.collation import ci_count, ci_group, ci_sum
from gastoflow.operators.ranking import rank_all, top_k
from gastoflow.plans.silver import Feed, with_parent


def exact_mean(total: str, count: str, scale: int = 6, precision: int = 16) -> F.Column:
    """``total / count`` rounded half up to ``scale`` places (NULL when count is 0)."""
    quotient = F.col(total) / F.nullif(F.col(count), F.lit(0))
    return F.round(quotient, scale).cast(f"decimal({precision},{scale})")


# -- Gold -------------------------------------------------------------------

def payments_with_trip(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments joined to their trip (collation-blind id match), trip agency attached."""
    t = trips.select(F.col("id_viagem").alias("trip_id"), "nome_orgao_superior")
    return payments.join(t, ci(payments["id_viagem"]) == ci(t["trip_id"]), "inner").drop("trip_id")


def gold_payments_by_agency_of(trips: DataFrame, payments: DataFrame) -> DataFrame:
    """Payment count (NULL amounts included) and exact total per trip agency."""
    joined = payments_with_trip(trips, payments)
    grouped = ci_group(joined, ["nome_orgao_superior"], [
        ci_count("qtd_pagamentos", "id_pagamento"),
        ci_sum("valor", "total_pago", "decimal(20,2)"),
    ])
    return grouped.select(F.col("nome_orgao_superior").alias("orgao"), "qtd_pagamentos", "total_pago")


# -- questions ---------------------------------------------------------------

def top_agencies_by_cost_of(trips: DataFrame, k: int = 5) -> DataFrame:
    grouped = ci_group(trips, ["nome_orgao_superior"], [
        ci_sum("valor_total", "custo_total", "decimal(22,2)"),
        ci_count("qtd_viagens"),
    ])
    ranked = top_k(grouped, [F.desc("custo_total"), F.asc("nome_orgao_superior")], k)
    return ranked.select(F.col("nome_orgao_superior").alias("orgao"), "custo_total", "qtd_viagens",
                         brl_currency("custo_total").alias("custo_total_formatado"))


def top_destinations_by_avg_cost_of(trips: DataFrame, k: int = 3, min_trips: int = 30) -> DataFrame:
    grouped = ci_group(trips.where(F.col("destinos").isNotNull()), ["destinos"], [
        ci_sum("valor_total", "soma", "decimal(22,2)"),
        ci_count("qtd_viagens"),
    ]).where(F.col("qtd_viagens") >= min_trips)
    with_mean = grouped.select(F.col("destinos").alias("destino"),
                               exact_mean("soma", "qtd_viagens").alias("custo_medio"), "qtd_viagens")
    ranked = top_k(with_mean, [F.desc("custo_medio"), F.asc("destino")], k)
    return ranked.select("destino", "custo_medio", "qtd_viagens",
                         brl_currency("custo_medio").alias("custo_medio_formatado"))


LONGEST_TRIP_COLUMNS = ["id_viagem", "nome_orgao_superior", "nome_viajante", "destinos",
                        "data_inicio", "data_fim", "duracao_dias", "valor_diarias",
                        "valor_passagens", "valor_outros_gastos", "valor_devolucao", "valor_total"]


def longest_trip_of(trips: DataFrame) -> DataFrame:
    return top_k(trips, [F.desc_nulls_last("duracao_dias"), F.asc("id_viagem")], 1) \
        .select(*LONGEST_TRIP_COLUMNS)


def longest_paid_trips_of(trips: DataFrame, k: int = 3) -> DataFrame:
    paid = trips.where(F.col("valor_total") > 0)
    ranked = top_k(paid, [F.desc_nulls_last("duracao_dias"), F.asc("id_viagem")], k)
    return ranked.select("id_viagem", "duracao_dias", "valor_total",
                         brl_currency("valor_total").alias("valor_total_formatado"),
                         day_label("duracao_dias").alias("rotulo"))


def top_paying_agencies_of(gold: DataFrame, k: int = 10) -> DataFrame:
    ranked = top_k(gold, [F.desc_nulls_last("total_pago"), F.asc("orgao")], k)
    return ranked.select("orgao", "qtd_pagamentos", "total_pago",
                         brl_currency("total_pago").alias("total_pago_formatado"))


def avg_by_payment_type_of(payments: DataFrame) -> DataFrame:
    grouped = ci_group(payments, ["tipo_pagamento"], [
        ci_sum("valor", "soma", "decimal(20,2)"),
        ci_count("n_valor", "valor"),
        ci_count("qtd"),
    ])
    with_mean = grouped.select(F.col("tipo_pagamento").alias("tipo"),
                               exact_mean("soma", "n_valor", 6, 14).alias("valor_medio"), "qtd")
    return rank_all(with_mean, [F.desc_nulls_last("valor_medio"), F.asc("tipo")]).select(
        "tipo", "valor_medio", "qtd", brl_currency("valor_medio").alias("valor_medio_formatado"))


def kept_partials(trips: DataFrame | None, child: DataFrame, keys: list[str],
                  aggs: dict[str, F.Column]) -> DataFrame:
    """Per (exact trip id, keys) partial aggregates of child rows, kept only for kept trips.

    Aggregating before the parent check collapses a trip that owns a large share
    of the child rows map-side, so only the partials meet the trip keys.  With
    ``trips`` None the child rows are taken as already filtered.
    """
    per = child.groupBy("id_viagem", *keys).agg(*[agg.alias(n) for n, agg in aggs.items()])
    return per if trips is None else with_parent(per, trips)


def legs_by_transport_mode_of(legs: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    part = kept_partials(trips, legs.where(F.col("meio_transporte").isNotNull()), ["meio_transporte"],
                         {"n": F.count(F.lit(1))})
    grouped = ci_group(part, ["meio_transporte"], [ci_sum("n", "qtd_trechos", "bigint")])
    return rank_all(grouped.select(F.col("meio_transporte").alias("meio"), "qtd_trechos"),
                    [F.desc("qtd_trechos"), F.asc("meio")])


def top_destination_states_of(legs: DataFrame, k: int = 10, trips: DataFrame | None = None) -> DataFrame:
    part = kept_partials(trips, legs.where(F.col("destino_uf").isNotNull()), ["destino_uf"],
                         {"n": F.count(F.lit(1))})
    grouped = ci_group(part, ["destino_uf"], [ci_sum("n", "qtd_trechos", "bigint")])
    ranked = top_k(grouped, [F.desc("qtd_trechos"), F.asc("destino_uf")], k)
    return ranked.select(F.col("destino_uf").alias("uf"), "qtd_trechos")


# -- jobs over a source folder ------------------------------------------------

def top_agencies_by_cost(spark: SparkSession, source: str) -> DataFrame:
    """Five parent agencies with the highest total net trip cost."""
    return top_agencies_by_cost_of(Feed.read(spark, source).trips)


def top_destinations_by_avg_cost(spark: SparkSession, source: str) -> DataFrame:
    """Three destination strings with the highest mean trip cost (at least 30 trips)."""
    return top_destinations_by_avg_cost_of(Feed.read(spark, source).trips)


def longest_trip(spark: SparkSession, source: str) -> DataFrame:
    """The single longest trip, whatever its cost."""
    return longest_trip_of(Feed.read(spark, source).trips)


def longest_paid_trips(spark: SparkSession, source: str) -> DataFrame:
    """Three longest trips with a positive net cost, with formatted cost and day label."""
    return longest_paid_trips_of(Feed.read(spark, source).trips)


def avg_by_payment_type(spark: SparkSession, source: str) -> DataFrame:
    """Mean payment and payment count per payment type."""
    return avg_by_payment_type_of(Feed.read(spark, source).payments)


def legs_by_transport_mode(spark: SparkSession, source: str) -> DataFrame:
    """Leg count per transport mode."""
    feed = Feed.read(spark, source)
    return legs_by_transport_mode_of(feed.legs_unfiltered, feed.kept_trips)


def top_destination_states(spark: SparkSession, source: str) -> DataFrame:
    """Ten destination states appearing in the most legs."""
    feed = Feed.read(spark, source)
    return top_destination_states_of(feed.legs_unfiltered, trips=feed.kept_trips)
