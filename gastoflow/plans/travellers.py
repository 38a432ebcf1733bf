"""Reports on single travellers: under which agencies they travel, and how long they are away."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gastoflow.functions.text import ci
from gastoflow.operators.collation import canonicalize, ci_count, ci_group
from gastoflow.plans.silver import Feed


def traveller_agency_changes_of(trips: DataFrame) -> DataFrame:
    """Trips per agency of every traveller who travelled under more than one.

    Agencies take their shown spelling first, so no window is ever partitioned
    by agency: one of them may own a third of all trips.
    """
    named = trips.where("nome_viajante IS NOT NULL").select("nome_viajante", "nome_orgao_superior")
    per_agency = ci_group(canonicalize(named, ["nome_orgao_superior"]), ["nome_viajante"],
                          [ci_count("qtd_viagens")], exact_keys=["nome_orgao_superior"])
    agencies = F.count(F.lit(1)).over(Window.partitionBy("nome_viajante"))
    return per_agency.withColumn("agencies", agencies).where("agencies > 1").select(
        "nome_viajante", F.col("nome_orgao_superior").alias("orgao"), "qtd_viagens")


def traveller_days_away_of(trips: DataFrame) -> DataFrame:
    """Per traveller, the trips, the days covered by any of them and the longest run of such days.

    Of the trips that start on one day only the last end matters, so a traveller
    has at most one row per calendar day before the rows are put in order.
    """
    dated = trips.where("nome_viajante IS NOT NULL AND data_fim >= data_inicio")
    last_end, count = F.max("data_fim").alias("data_fim"), F.sum("n").alias("n")
    starts = dated.groupBy("nome_viajante", "data_inicio").agg(last_end, F.count(F.lit(1)).alias("n")) \
        .groupBy(ci("nome_viajante").alias("traveller"), "data_inicio") \
        .agg(F.min("nome_viajante").alias("nome_viajante"), last_end, count)
    in_order = Window.partitionBy("traveller").orderBy("data_inicio")
    covered_to = F.max("data_fim").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("data_inicio") > F.date_add(covered_to, 1), F.lit(True)).cast("int")
    absences = starts.withColumn("begins", begins).withColumn("absence", F.sum("begins").over(in_order)) \
        .groupBy("traveller", "absence").agg(
            F.min("nome_viajante").alias("nome_viajante"), count,
            (F.datediff(F.max("data_fim"), F.min("data_inicio")) + 1).cast("long").alias("days"))
    return absences.groupBy("traveller").agg(
        F.min("nome_viajante").alias("nome_viajante"), F.sum("n").alias("qtd_viagens"),
        F.sum("days").alias("dias_fora"), F.max("days").alias("maior_ausencia")).drop("traveller")


def traveller_agency_changes(spark: SparkSession, source: str) -> DataFrame:
    """Travellers booked under two or more parent agencies, with their trips per agency."""
    return traveller_agency_changes_of(Feed.read(spark, source).trips)


def traveller_days_away(spark: SparkSession, source: str) -> DataFrame:
    """Days away per traveller, overlapping trips counted once, and the longest absence."""
    return traveller_days_away_of(Feed.read(spark, source).trips)
