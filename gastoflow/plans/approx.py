"""Approximate reports with bounded memory per group: distinct travellers,
cost quantiles, and the most frequent destination cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.operators.collation import ci_count, ci_group, ci_sum
from gastoflow.operators.ranking import top_k
from gastoflow.operators.sketches import distinct_sketch, quantile_sketch_bigint
from gastoflow.plans.questions import kept_partials
from gastoflow.plans.silver import Feed

AGENCY = "nome_orgao_superior"


def approx_distinct_travellers_by_agency_of(trips: DataFrame) -> DataFrame:
    named = trips.where(F.col("nome_viajante").isNotNull())
    grouped = ci_group(named, [AGENCY], [ci_count("qtd_viagens"),
                                         distinct_sketch("nome_viajante", "sketch")])
    return grouped.select(F.col(AGENCY).alias("orgao"), "qtd_viagens",
                          F.hll_sketch_estimate("sketch").cast("bigint").alias("viajantes_aprox"))


def approx_trip_cost_quantiles_of(trips: DataFrame) -> DataFrame:
    """p50, p90, p99 of net trip cost per agency from KLL sketches over cents.

    Amounts have two decimals, so a sketch of whole cents returns values that
    are exactly amounts of the agency.
    """
    cents = (F.col("valor_total") * 100).cast("bigint")
    grouped = ci_group(trips, [AGENCY], [ci_count("qtd_viagens"),
                                         quantile_sketch_bigint(cents, "sketch")])

    def q(p: float) -> F.Column:
        return (F.kll_sketch_get_quantile_bigint("sketch", F.lit(p)) / 100).cast("decimal(12,2)")

    return grouped.select(F.col(AGENCY).alias("orgao"), "qtd_viagens",
                          q(0.5).alias("p50"), q(0.9).alias("p90"), q(0.99).alias("p99"))


def approx_top_destination_cities_of(legs: DataFrame, trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent destination cities among legs of kept trips.

    Counts come from the two-step collated aggregate, whose partial step keeps
    one counter per city spelling per task; with a bounded set of places that
    state is small, and the counts it returns are exact (zero error).
    """
    cities = legs.where(F.col("destino_cidade").isNotNull() & F.col("destino_uf").isNotNull())
    counts = kept_partials(trips, cities, ["destino_cidade", "destino_uf"], {"n": F.count(F.lit(1))})
    counted = ci_group(counts, ["destino_cidade", "destino_uf"], [ci_sum("n", "qtd_aprox", "bigint")], show="group")
    return top_k(counted, [F.desc("qtd_aprox"), F.asc("destino_cidade"), F.asc("destino_uf")], k)


def approx_distinct_travellers_by_agency(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct travellers per agency (HLL sketches)."""
    return approx_distinct_travellers_by_agency_of(Feed.read(spark, source).trips)


def approx_trip_cost_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of net trip cost per agency."""
    return approx_trip_cost_quantiles_of(Feed.read(spark, source).trips)


def approx_top_destination_cities(spark: SparkSession, source: str) -> DataFrame:
    """Twenty most frequent leg destination cities."""
    feed = Feed.read(spark, source)
    return approx_top_destination_cities_of(feed.legs_unfiltered, feed.kept_trips)
