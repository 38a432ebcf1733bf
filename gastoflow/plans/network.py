"""The city network implied by trip legs: connected components and importance rank.

A node is a (city, state) pair compared under the case-, accent- and
trailing-space-blind collation and shown as its smallest spellings.  The leg
table is reduced to distinct spelling pairs and weighted node pairs in hash
aggregates; the iterative graph algorithms then run on that graph, whose size
is bounded by the number of places, not by the number of legs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gastoflow.functions.text import ci
from gastoflow.operators.graph import connected_components, pagerank
from gastoflow.operators.materialize import materialize
from gastoflow.plans.questions import kept_partials
from gastoflow.plans.silver import Feed

ENDS = {"o": ("origem_cidade", "origem_uf"), "d": ("destino_cidade", "destino_uf")}


def city_graph(legs: DataFrame, trips: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Nodes (``id``, ``cidade``, ``uf``) and weighted directed edges (``src``, ``dst``, ``w``).

    Only legs of ``trips`` count, or all if there are none given.

    Node ids are the shown label ``cidade/uf``.
    """
    usable = legs.where(F.col("origem_cidade").isNotNull() & F.col("origem_uf").isNotNull()
                        & F.col("destino_cidade").isNotNull() & F.col("destino_uf").isNotNull())
    ends = [*ENDS["o"], *ENDS["d"]]
    pairs = kept_partials(trips, usable, ends, {"w": F.count(F.lit(1))}).groupBy(*ends).agg(F.sum("w").alias("w"))
    pairs = materialize(pairs)
    spellings = pairs.select(F.col("origem_cidade").alias("cidade"), F.col("origem_uf").alias("uf")) \
        .unionByName(pairs.select(F.col("destino_cidade").alias("cidade"),
                                  F.col("destino_uf").alias("uf"))).distinct()
    node = Window.partitionBy(ci("cidade"), ci("uf"))
    shown = spellings.select(
        "cidade", "uf",
        F.min("cidade").over(node).alias("show_cidade"), F.min("uf").over(node).alias("show_uf"))
    shown = materialize(shown.withColumn("id", F.concat_ws("/", "show_cidade", "show_uf")))
    nodes = shown.select("id", F.col("show_cidade").alias("cidade"), F.col("show_uf").alias("uf")).distinct()
    src = shown.select(F.col("cidade").alias("origem_cidade"), F.col("uf").alias("origem_uf"),
                       F.col("id").alias("src"))
    dst = shown.select(F.col("cidade").alias("destino_cidade"), F.col("uf").alias("destino_uf"),
                       F.col("id").alias("dst"))
    edges = pairs.join(src, list(ENDS["o"])).join(dst, list(ENDS["d"])) \
        .groupBy("src", "dst").agg(F.sum("w").alias("w"))
    return materialize(nodes), materialize(edges)


def city_travel_components_of(legs: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    nodes, edges = city_graph(legs, trips)
    comps = connected_components(nodes.select("id"), edges)
    return nodes.join(comps, "id").select("cidade", "uf", F.col("component").alias("componente"))


def city_travel_rank_of(legs: DataFrame, trips: DataFrame | None = None) -> DataFrame:
    nodes, edges = city_graph(legs, trips)
    ranks = pagerank(nodes.select("id"), edges)
    return nodes.join(ranks, "id").select("cidade", "uf", "rank")


def city_travel_components(spark: SparkSession, source: str) -> DataFrame:
    """Connected networks of cities linked by trip legs."""
    feed = Feed.read(spark, source)
    return city_travel_components_of(feed.legs_unfiltered, feed.kept_trips)


def city_travel_rank(spark: SparkSession, source: str) -> DataFrame:
    """PageRank of cities in the leg network, links weighted by leg counts."""
    feed = Feed.read(spark, source)
    return city_travel_rank_of(feed.legs_unfiltered, feed.kept_trips)
