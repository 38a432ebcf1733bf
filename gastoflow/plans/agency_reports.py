"""Reports that answer one question for every parent agency, and the list of people who travel.

Names are compared ignoring case, accents and trailing spaces and take their
shown spelling before anything is grouped, so all heavy groupings hash plain text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gastoflow.functions.text import ci, is_blank, strip_spaces
from gastoflow.operators.collation import canonicalize
from gastoflow.plans.analytics import trip_destinations_exploded_of
from gastoflow.plans.silver import Feed, kept_trip_rows, type_trips

AGENCY = "nome_orgao_superior"
ROUTE = ["pais_origem_ida", "uf_origem_ida", "pais_destino_ida", "uf_destino_ida"]
RETURN = [f"{part}_{end}_volta" for end in ("origem", "destino") for part in ("pais", "uf", "cidade")]


def _by_trip(rows: DataFrame, trips: DataFrame) -> DataFrame:
    """Rows with an ``id_viagem``, already summed per trip id, with the trip's agency as ``orgao``."""
    agency = trips.select(F.col("id_viagem").alias("trip_id"), F.col(AGENCY).alias("orgao"))
    return rows.join(agency, ci("id_viagem") == ci("trip_id")).drop("id_viagem", "trip_id")


def agency_fare_savings_of(trips: DataFrame, raw_tickets: DataFrame) -> DataFrame:
    """Tickets per agency above the usual fare of their route, and by how much.

    The usual fare is the median of all tickets of a route.  Fares are counted in
    half cents, in which the mean of two fares is a whole number.  Tickets are
    summed per spelling of the route and fare before the median, and per trip
    before they meet the trips.
    """
    from gastoflow.functions.parse import parse_amount
    has_return = ~F.forall(F.array(*RETURN), lambda x: F.coalesce(is_blank(x), F.lit(True)))
    tickets = raw_tickets.select(
        "id_viagem", *[F.coalesce(strip_spaces(c), F.lit("")).alias(c) for c in ROUTE], has_return.alias("volta"),
        (parse_amount("valor_passagem") * 200).cast("bigint").alias("fare")).where("fare IS NOT NULL")
    # orphans have no say in what is usual
    tickets = _by_trip(tickets.groupBy(*tickets.columns).agg(F.count(F.lit(1)).alias("n")),
                       canonicalize(trips.select("id_viagem", AGENCY), [AGENCY]))
    tickets = tickets.groupBy("orgao", *ROUTE, "volta", "fare").agg(F.sum("n").alias("n"))
    fares = tickets.groupBy(*ROUTE, "volta", "fare").agg(F.sum("n").alias("n"))
    routes = fares.groupBy(*[ci(c).alias(f"_{c}") for c in ROUTE], "volta").agg(
        F.expr("percentile(fare, 0.5, n)").cast("bigint").alias("usual"))
    same = [ci(c) == F.col(f"_{c}") for c in ROUTE]
    usual = fares.select(*ROUTE, "volta").distinct().join(routes.withColumnRenamed("volta", "_volta"), [
        *same, F.col("volta") == F.col("_volta")]).select(*ROUTE, "volta", "usual")
    above = F.greatest(F.col("fare") - F.col("usual"), F.lit(0))
    money = lambda half_cents: (F.sum(half_cents * F.col("n")).cast("decimal(20,0)") / 200)
    return tickets.join(usual, [*ROUTE, "volta"]).groupBy("orgao").agg(
        F.sum("n").alias("qtd_passagens"), money(F.col("fare")).cast("decimal(20,2)").alias("total_tarifa"),
        F.sum(F.when(above > 0, F.col("n")).otherwise(0)).alias("qtd_acima"),
        F.round(money(above), 2).cast("decimal(20,2)").alias("economia"))


def _foremost(rows: DataFrame, name: str, value: str, shown: str, shown_value: str) -> DataFrame:
    """The ``name`` with the greatest ``value`` of each agency, the smaller name if two are equal."""
    first = F.min(F.struct((-F.col(value)).alias("least"), F.col(name).alias("name"))).alias("first")
    return rows.groupBy("orgao").agg(first).select(
        "orgao", F.col("first.name").alias(shown), (-F.col("first.least")).alias(shown_value))


def agency_travel_profile_of(trips: DataFrame, legs: DataFrame) -> DataFrame:
    """What each agency spent, and its foremost traveller, destination and means of transport.

    ``legs`` may hold legs of other trips, which are left out.
    """
    trips = canonicalize(trips.select("id_viagem", AGENCY, "nome_viajante", "destinos", "valor_total"), [AGENCY, "nome_viajante"])
    totals = trips.groupBy(F.col(AGENCY).alias("orgao")).agg(
        F.count(F.lit(1)).alias("qtd_viagens"), F.sum("valor_total").cast("decimal(22,2)").alias("custo_total"))
    travellers = trips.where("nome_viajante IS NOT NULL").groupBy(F.col(AGENCY).alias("orgao"), "nome_viajante") \
        .agg(F.sum("valor_total").cast("decimal(22,2)").alias("cost"))
    named = canonicalize(trip_destinations_exploded_of(trips), ["destino"]).select("id_viagem", "destino").distinct()
    places = _by_trip(named, trips).groupBy("orgao", "destino").agg(F.count(F.lit(1)).alias("n"))
    used = legs.where("meio_transporte IS NOT NULL").groupBy("id_viagem", "meio_transporte").agg(F.count(F.lit(1)).alias("n"))
    modes = canonicalize(_by_trip(used, trips).groupBy("orgao", "meio_transporte").agg(F.sum("n").alias("n")), ["meio_transporte"]) \
        .groupBy("orgao", "meio_transporte").agg(F.sum("n").alias("n"))
    return totals.join(_foremost(travellers, "nome_viajante", "cost", "viajante", "custo_viajante"), "orgao", "left") \
        .join(_foremost(places, "destino", "n", "destino", "viagens_destino"), "orgao", "left") \
        .join(_foremost(modes, "meio_transporte", "n", "meio", "trechos_meio"), "orgao", "left")


def traveller_registry_of(raw_trips: DataFrame) -> DataFrame:
    """Every person, known by name and masked taxpayer id, with the others of that name counted.

    Trips are summed per person and agency first, so that a person's agencies are
    counted without looking at single trips again.
    """
    cpf = strip_spaces("cpf_viajante")
    known = kept_trip_rows(raw_trips).withColumn("cpf_viajante", F.when(cpf != "", cpf))
    trips = canonicalize(type_trips(known, ("cpf_viajante",)).where("nome_viajante IS NOT NULL"), ["nome_viajante", AGENCY])
    # what is written last counts; a trip without a start comes before all others
    last: Column = F.struct("data_inicio", "id_viagem")
    person = ["nome_viajante", "cpf_viajante"]
    per_agency = trips.groupBy(*person, AGENCY).agg(
        F.count(F.lit(1)).alias("n"), F.sum("valor_total").alias("cost"), F.min("data_inicio").alias("first_start"),
        F.max("data_inicio").alias("last_start"), F.max(last).alias("last"), F.max_by(F.struct("cargo"), last).alias("job"))
    people = per_agency.groupBy(*person).agg(
        F.sum("n").alias("qtd_viagens"), F.sum("cost").cast("decimal(22,2)").alias("custo_total"),
        F.count(F.lit(1)).alias("qtd_orgaos"), F.min("first_start").alias("primeira_viagem"),
        F.max("last_start").alias("ultima_viagem"), F.max_by("job", "last")["cargo"].alias("cargo"))
    namesakes = F.count(F.lit(1)).over(Window.partitionBy("nome_viajante")) - 1
    return people.select(*person, namesakes.alias("homonimos"), "qtd_viagens", "custo_total", "qtd_orgaos",
                         "primeira_viagem", "ultima_viagem", "cargo")


def agency_fare_savings(spark: SparkSession, source: str) -> DataFrame:
    """What each agency would have saved had no ticket cost more than is usual on its route."""
    feed = Feed.read(spark, source)
    return agency_fare_savings_of(feed.trips, feed.raw.passagem)


def agency_travel_profile(spark: SparkSession, source: str) -> DataFrame:
    """How much each agency spent, on whom, where to and by what means."""
    feed = Feed.read(spark, source)
    return agency_travel_profile_of(feed.trips, feed.legs_unfiltered)


def traveller_registry(spark: SparkSession, source: str) -> DataFrame:
    """Every person who travels, people who share a name told apart."""
    return traveller_registry_of(Feed.read(spark, source).raw.viagem)
