"""The bars of the report's charts as one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gastoflow.functions.fmt import in_millions
from gastoflow.plans import questions as q
from gastoflow.plans.silver import Feed


def _bars(chart: str, answer: DataFrame, order: list[Column], label: str, value: Column, text: Column) -> DataFrame:
    """The rows of one answer as bars; answers have a few rows, so one window numbers them."""
    return answer.select(F.lit(chart).alias("grafico"), F.row_number().over(Window.orderBy(*order)).alias("posicao"),
                         F.col(label).alias("rotulo"), value.cast("double").alias("valor"), text.alias("texto"))


def report_chart_data(spark: SparkSession, source: str) -> DataFrame:
    """Position, label, value and text of every bar; totals are in millions."""
    feed = Feed.read(spark, source)
    gold = q.gold_payments_by_agency_of(feed.trips, feed.payments_unfiltered)
    millions = lambda name: in_millions(F.col(name).cast("double"))
    legs = F.col("qtd_trechos")
    return reduce(DataFrame.unionByName, [
        _bars("top_agencies_by_cost", q.top_agencies_by_cost_of(feed.trips),
              [F.desc("custo_total"), F.asc("orgao")], "orgao", millions("custo_total"), F.col("custo_total_formatado")),
        _bars("top_destinations_by_avg_cost", q.top_destinations_by_avg_cost_of(feed.trips),
              [F.desc("custo_medio"), F.asc("destino")], "destino", F.col("custo_medio"), F.col("custo_medio_formatado")),
        _bars("longest_paid_trips", q.longest_paid_trips_of(feed.trips),
              [F.desc_nulls_last("duracao_dias"), F.asc("id_viagem")], "rotulo", F.col("valor_total"),
              F.col("valor_total_formatado")),
        _bars("top_paying_agencies", q.top_paying_agencies_of(gold),
              [F.desc_nulls_last("total_pago"), F.asc("orgao")], "orgao", millions("total_pago"),
              F.col("total_pago_formatado")),
        _bars("avg_by_payment_type", q.avg_by_payment_type_of(feed.payments),
              [F.desc_nulls_last("valor_medio"), F.asc("tipo")], "tipo", F.col("valor_medio"),
              F.col("valor_medio_formatado")),
        _bars("legs_by_transport_mode", q.legs_by_transport_mode_of(feed.legs_unfiltered, feed.kept_trips),
              [F.desc("qtd_trechos"), F.asc("meio")], "meio", legs, legs.cast("string")),
        _bars("top_destination_states", q.top_destination_states_of(feed.legs_unfiltered, trips=feed.kept_trips),
              [F.desc("qtd_trechos"), F.asc("uf")], "uf", legs, legs.cast("string")),
    ])
