"""Estimate the net cost of trips whose costs are not posted yet.

Trips with a positive posted net cost are the labelled set; those whose id ends
in '7' are held out for testing and the rest train the model.  Pending trips
(all four amounts blank) get an estimate from the same model.

Features come from the trip itself (duration, status, urgency, agency, number
of destinations) and from its children: per-diem days, legs abroad and air
legs from the legs, fares, fees and ticket count from the tickets.  Costs are
roughly log-normal around what duration and fares imply, so a random forest
(Spark ML, trained on the executors) learns the logarithm of the net cost and
the estimate is its exponential, a conditional median that the mean absolute
error rewards.  Children are pre-aggregated per exact trip id before they meet
the trips.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.functions.parse import parse_amount
from gastoflow.functions.text import ci, clean_text
from gastoflow.operators.collation import canonicalize
from gastoflow.operators.materialize import materialize
from gastoflow.plans.silver import Feed

AMOUNTS = ["valor_diarias", "valor_passagens", "valor_devolucao", "valor_outros_gastos"]
NUMERIC = ["duracao", "realizada", "urgente", "n_destinos", "n_trechos", "dias_trechos",
           "n_exterior", "dias_exterior", "n_aereo", "n_passagens", "tarifas", "taxas",
           "fare_total", "mes_inicio", "log_dias", "log_fare"]


def child_totals(trips: DataFrame, child: DataFrame, aggs: dict[str, F.Column]) -> DataFrame:
    """Per kept trip (stored id ``trip_id``): ``aggs`` over its child rows, 0 when none.

    Children are aggregated on their exact id first, then matched to trips under
    the collation and summed again per trip.
    """
    per_id = child.groupBy("id_viagem").agg(*[agg.alias(name) for name, agg in aggs.items()])
    t = trips.select(F.col("id_viagem").alias("trip_id"))
    joined = t.join(per_id, ci(t["trip_id"]) == ci(per_id["id_viagem"]), "left")
    return joined.groupBy("trip_id").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("double").alias(name) for name in aggs])


def trip_features(trips: DataFrame, legs: DataFrame, tickets: DataFrame) -> DataFrame:
    """One row per trip: labels, split flags and numeric features.

    ``legs`` are typed leg rows that also carry the raw ``pais_destino``; legs
    abroad matter because per diems abroad are paid at higher rates.
    """
    pais = F.trim(F.col("pais_destino"))
    abroad = (pais != F.lit("")) & (ci(pais) != ci(F.lit("Brasil")))
    leg_totals = child_totals(trips, legs, {
        "n_trechos": F.count(F.lit(1)), "dias_trechos": F.sum("numero_diarias"),
        "n_exterior": F.count_if(abroad),
        "dias_exterior": F.sum(F.when(abroad, F.col("numero_diarias"))),
        "n_aereo": F.count_if(ci(F.col("meio_transporte")) == ci(F.lit("Aéreo")))})
    ticket_totals = child_totals(trips, tickets, {
        "n_passagens": F.count(F.lit(1)), "tarifas": F.sum("valor_passagem"),
        "taxas": F.sum("taxa_servico")})
    base = trips.select(
        "id_viagem", "nome_orgao_superior", "valor_total",
        F.when(F.col("valor_total") > 0, F.lit(True)).otherwise(F.lit(False)).alias("labelled"),
        F.col("id_viagem").endswith("7").alias("held_out"),
        F.least(*[F.col(a).isNull() for a in AMOUNTS]).alias("pending"),
        F.coalesce(F.col("duracao_dias"), F.lit(-1)).cast("double").alias("duracao"),
        (ci(F.col("situacao")) == ci(F.lit("Realizada"))).cast("double").alias("realizada"),
        (ci(F.col("viagem_urgente")) == ci(F.lit("SIM"))).cast("double").alias("urgente"),
        F.coalesce(F.size(F.split("destinos", ",")), F.lit(0)).cast("double").alias("n_destinos"),
        F.coalesce(F.month("data_inicio"), F.lit(0)).cast("double").alias("mes_inicio"),
    )
    base = canonicalize(base, ["nome_orgao_superior"])
    features = base.join(leg_totals, base["id_viagem"] == leg_totals["trip_id"], "left").drop("trip_id") \
        .join(ticket_totals, base["id_viagem"] == ticket_totals["trip_id"], "left").drop("trip_id")
    derived = ("duracao", "fare_total", "log_dias", "log_fare")
    filled = features.fillna(0.0, subset=[c for c in NUMERIC if c not in derived])
    return (filled.withColumn("fare_total", F.col("tarifas") + F.col("taxas"))
                  .withColumn("log_dias", F.log1p(F.greatest(F.col("duracao"), F.lit(0.0))))
                  .withColumn("log_fare", F.log1p(F.greatest(F.col("fare_total"), F.lit(0.0))))
                  .withColumn("nome_orgao_superior", F.coalesce("nome_orgao_superior", F.lit(""))))


def pending_trip_cost_estimate_of(trips: DataFrame, legs: DataFrame, tickets: DataFrame,
                                  seed: int = 7) -> DataFrame:
    features = materialize(trip_features(trips, legs, tickets))
    train = features.where(F.col("labelled") & ~F.col("held_out")) \
        .withColumn("label", F.log(F.col("valor_total").cast("double")))
    agencies = train.select("nome_orgao_superior").distinct().count()
    model = Pipeline(stages=[
        StringIndexer(inputCol="nome_orgao_superior", outputCol="orgao_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=[*NUMERIC, "orgao_idx"], outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="label", numTrees=200, maxDepth=6,
                              minInstancesPerNode=3, maxBins=max(64, agencies + 2), seed=seed),
    ]).fit(train)
    scored = features.where((F.col("labelled") & F.col("held_out")) | F.col("pending"))
    predicted = model.transform(scored)
    return predicted.select(
        "id_viagem",
        F.when(F.col("pending"), F.lit("pendente")).otherwise(F.lit("teste")).alias("conjunto"),
        F.exp("prediction").alias("estimativa"))


def legs_with_country(feed: Feed) -> DataFrame:
    """Typed leg fields the model uses, with the raw destination country (before the orphan filter)."""
    return feed.raw.trecho.select(
        "id_viagem", "pais_destino", parse_amount("numero_diarias").alias("numero_diarias"),
        clean_text("meio_transporte").alias("meio_transporte"))


def pending_trip_cost_estimate(spark: SparkSession, source: str) -> DataFrame:
    """Estimated net cost of held-out and pending trips."""
    feed = Feed.read(spark, source)
    return pending_trip_cost_estimate_of(feed.trips, legs_with_country(feed), feed.tickets_unfiltered)
