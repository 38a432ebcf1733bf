"""Traveller, payment order and chart reports against answers worked out by hand or by brute force."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal

from gastoflow.functions.text import ci
from gastoflow.plans import analytics, questions
from gastoflow.plans.audit import silver_dropped_rows
from gastoflow.plans.charts import report_chart_data
from gastoflow.plans.payment_orders import agency_monthly_reconciliation, agency_monthly_reconciliation_of
from gastoflow.plans.silver import Feed
from gastoflow.plans.travellers import traveller_agency_changes_of, traveller_days_away, traveller_days_away_of

TRIP = "id_viagem string, nome_viajante string, nome_orgao_superior string, data_inicio date, data_fim date, valor_total decimal(12,2)"


def day(month, number):
    return date(2025, month, number)


def test_days_away_count_once_and_touching_trips_continue(spark):
    trips = spark.createDataFrame([
        ("1", "Ana", "A", day(1, 1), day(1, 10), None), ("2", "ANA ", "A", day(1, 3), day(1, 4), None),
        ("3", "Ana", "A", day(1, 11), day(1, 12), None), ("4", "Ana", "A", day(2, 1), day(2, 1), None),
        ("5", "Ana", "A", day(1, 1), day(1, 2), None), ("6", "Rui", "A", day(1, 2), day(1, 1), None),
        ("7", None, "A", day(1, 1), day(1, 2), None), ("8", "Eva", "A", None, day(1, 2), None)], TRIP)
    assert [tuple(r) for r in traveller_days_away_of(trips).collect()] == [("ANA ", 5, 13, 12)]


def test_days_away_equal_a_set_of_days(spark, sf001):
    trips = Feed.read(spark, sf001).trips.where("nome_viajante IS NOT NULL AND data_fim >= data_inicio")
    days = defaultdict(set)
    spelled = {r[0]: r[1] for r in trips.select("nome_viajante").distinct().alias("a").join(
        trips.select(ci("nome_viajante").alias("k"), "nome_viajante").groupBy("k").agg({"nome_viajante": "min"}),
        ci("a.nome_viajante") == ci("k")).select("a.nome_viajante", "min(nome_viajante)").collect()}
    for name, first, last in trips.select("nome_viajante", "data_inicio", "data_fim").collect():
        days[spelled[name]] |= {first + timedelta(n) for n in range((last - first).days + 1)}
    found = {r["nome_viajante"]: r["dias_fora"] for r in traveller_days_away(spark, sf001).collect()}
    assert found == {name: len(covered) for name, covered in days.items()}


def test_spellings_of_one_agency_are_no_change(spark):
    trips = spark.createDataFrame([
        ("1", "Ana", "Saúde", None, None, None), ("2", "ana", "SAUDE", None, None, None),
        ("3", "Rui", "Saúde", None, None, None), ("4", "RUI", "Defesa", None, None, None),
        ("5", "Rui", "saude ", None, None, None)], TRIP)
    assert sorted(map(tuple, traveller_agency_changes_of(trips).collect())) == [("RUI", "Defesa", 1), ("RUI", "SAUDE", 2)]


def test_months_reconcile_per_agency(spark):
    trips = spark.createDataFrame([
        ("T1", "Ana", "Saúde", day(1, 5), day(1, 6), Decimal("100.00")),
        ("T2", "Ana", "SAUDE", None, None, None)], TRIP)
    orders = spark.createDataFrame([
        (1, "t1 ", "PASSAGEM", day(2, 1), Decimal("60.00")), (2, "T1", "PASSAGEM", None, Decimal("5.00")),
        (3, "T1", " ", day(2, 1), Decimal("7.00")), (4, "T9", "PASSAGEM", day(2, 1), Decimal("9.00")),
        (5, "T2", "PASSAGEM", day(2, 3), None)],
        "id_ordem long, id_viagem string, tipo_pagamento string, data_pagamento date, valor decimal(12,2)")
    rows = {r["mes"]: tuple(r)[2:] for r in agency_monthly_reconciliation_of(trips, orders).collect()}
    assert rows == {None: (1, 0, 1, 5, 5, None), day(1, 1): (1, 100, 0, 0, -100, -100), day(2, 1): (0, 0, 2, 60, 60, -40)}


def test_monthly_costs_add_up_to_the_agency_totals(spark, sf001):
    total = defaultdict(Decimal)
    for r in agency_monthly_reconciliation(spark, sf001).collect():
        total[r["orgao"]] += r["custo_viagens"]
    assert total == {r["orgao"]: r["custo_viagens"] for r in analytics.agency_cost_reconciliation(spark, sf001).collect()}


def test_chart_bars_follow_the_answers(spark, sf001):
    bars = report_chart_data(spark, sf001).orderBy("grafico", "posicao").collect()
    cost = [r for r in bars if r["grafico"] == "top_agencies_by_cost"]
    answers = questions.top_agencies_by_cost(spark, sf001).collect()
    assert [(b["posicao"], b["rotulo"], b["texto"]) for b in cost] == [
        (i, a["orgao"], a["custo_total_formatado"]) for i, a in enumerate(answers, 1)]
    assert all(abs(b["valor"] * 1e6 - float(a["custo_total"])) < 0.01 for b, a in zip(cost, answers))
    modes = questions.legs_by_transport_mode(spark, sf001).collect()
    assert [b["texto"] for b in bars if b["grafico"] == "legs_by_transport_mode"] == [str(m["qtd_trechos"]) for m in modes]


def test_dropped_rows_are_counted_without_whole_row_grouping(spark, sf001):
    plan = silver_dropped_rows(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert "justificativa" not in "".join(line for line in plan.splitlines() if "Aggregate" in line)
