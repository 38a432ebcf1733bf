"""Golden rows: a tiny hand-made feed with exact expected answers.

All names, ids and amounts below are made up for the test.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from gastoflow.plans import questions as q
from gastoflow.plans.silver import Feed
from gastoflow.plans.validation import validation_report_of
from gastoflow.schemas import raw_column_names
from gastoflow.sources.raw import RawTables


def raw_frame(spark, table, rows):
    cols = raw_column_names(table)
    full = [tuple(r.get(c, "") for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


TRIPS = [
    dict(id_viagem="001", nome_orgao_superior="Ministério A", data_inicio="01/01/2025",
         data_fim="05/01/2025", destinos="Brasília/DF", valor_diarias="1.234,50",
         valor_passagens="500,00", valor_devolucao="34,50", valor_outros_gastos="10,00"),
    dict(id_viagem="002", nome_orgao_superior=" MINISTERIO A ", data_inicio="1/2/2025",
         data_fim="1/2/2025", destinos="BRASILIA/DF", valor_diarias="100,00"),
    dict(id_viagem="003", nome_orgao_superior="Ministério B", data_inicio="01/01/2025",
         data_fim="19/01/2026", destinos="São Paulo/SP"),
    dict(id_viagem="004", nome_orgao_superior="Ministério B", data_inicio="10/03/2025",
         data_fim="08/03/2025", valor_diarias="10,00", valor_passagens="0,00",
         valor_devolucao="60,00", valor_outros_gastos="0,00"),
    dict(id_viagem="005", nome_orgao_superior="Ministério C", data_inicio="01/04/2025",
         destinos="São Paulo/SP", valor_diarias="1.5", valor_passagens="0,005"),
    dict(id_viagem="006", nome_orgao_superior="  ", data_inicio="01/05/2025", valor_diarias="1,00"),
    dict(id_viagem="", nome_orgao_superior="Ministério A", valor_diarias="1,00"),
]
PAYMENTS = [
    dict(id_viagem="001", tipo_pagamento="DIÁRIAS", valor="1.234,50"),
    dict(id_viagem="001", tipo_pagamento="PASSAGEM", valor="500,00"),
    dict(id_viagem="002 ", tipo_pagamento="diarias", valor="100,00"),
    dict(id_viagem="002", tipo_pagamento="DIÁRIAS", valor=""),
    dict(id_viagem="004", tipo_pagamento="RESTITUIÇÃO", valor="60,00"),
    dict(id_viagem="001", tipo_pagamento="", valor="9,99"),
    dict(id_viagem=" 001", tipo_pagamento="PASSAGEM", valor="7,00"),
    dict(id_viagem="006", tipo_pagamento="PASSAGEM", valor="1,00"),
    dict(id_viagem="999", tipo_pagamento="PASSAGEM", valor="abc"),
]
TICKETS = [
    dict(id_viagem="001", meio_transporte="Aéreo", valor_passagem="480,00", taxa_servico="20,00",
         data_emissao="20/12/2024"),
    dict(id_viagem="003"),
    dict(id_viagem="999", meio_transporte="Aéreo", valor_passagem="-1,00"),
]
LEGS = [
    dict(id_viagem="001", sequencia_trecho="1", meio_transporte="Aéreo", destino_uf="São Paulo",
         numero_diarias="0,50"),
    dict(id_viagem="001", sequencia_trecho="2", meio_transporte="Aéreo",
         destino_uf="Distrito Federal", numero_diarias="3,50"),
    dict(id_viagem="002", sequencia_trecho="1", meio_transporte="Veículo Oficial",
         destino_uf="SAO PAULO", numero_diarias="1,00"),
    dict(id_viagem="003"),
    dict(id_viagem="003", meio_transporte="Aéreo"),
    dict(id_viagem="999", sequencia_trecho="1", meio_transporte="Aéreo", destino_uf="Acre",
         numero_diarias="1,00"),
]


def feed_of(spark, trips=TRIPS, payments=PAYMENTS, tickets=TICKETS, legs=LEGS) -> Feed:
    return Feed(RawTables(raw_frame(spark, "raw_viagem", trips),
                          raw_frame(spark, "raw_pagamento", payments),
                          raw_frame(spark, "raw_passagem", tickets),
                          raw_frame(spark, "raw_trecho", legs)))


@pytest.fixture(scope="module")
def feed(spark):
    return feed_of(spark)


def test_silver_trips_totals_and_durations(feed):
    rows = {r["id_viagem"]: (r["valor_total"], r["duracao_dias"]) for r in feed.trips.collect()}
    assert rows == {"001": (Decimal("1710.00"), 4), "002": (Decimal("100.00"), 0),
                    "003": (Decimal("0.00"), 383), "004": (Decimal("-50.00"), -2),
                    "005": (Decimal("15.01"), None)}


def test_silver_children_keep_only_rows_of_kept_trips(feed):
    assert sorted(r["id_viagem"] for r in feed.payments.collect()) == ["001", "001", "002", "002 ", "004"]
    assert sorted(r["id_viagem"] for r in feed.tickets.collect()) == ["001", "003"]
    assert sorted(r["id_viagem"] for r in feed.legs.collect()) == ["001", "001", "002", "003", "003"]


def broken_rules(feed):
    """The failing (table, rule) pairs; the report always lists all 21."""
    report = validation_report_of(feed).collect()
    assert len({(r["table_name"], r["rule"]) for r in report}) == len(report) == 21
    return {(r["table_name"], r["rule"]) for r in report if not r["passed"]}


def test_golden_rows_break_no_rule(feed):
    assert not broken_rules(feed)


def test_answers(feed):
    def rows(df, n):
        return [tuple(r)[:n] for r in df.collect()]

    assert rows(q.top_agencies_by_cost_of(feed.trips), 3) == [
        ("MINISTERIO A", Decimal("1810.00"), 2), ("Ministério C", Decimal("15.01"), 1),
        ("Ministério B", Decimal("-50.00"), 2)]
    assert rows(q.top_destinations_by_avg_cost_of(feed.trips, min_trips=2), 3) == [
        ("BRASILIA/DF", Decimal("905.000000"), 2), ("São Paulo/SP", Decimal("7.505000"), 2)]
    assert q.top_destinations_by_avg_cost_of(feed.trips).count() == 0
    longest = q.longest_trip_of(feed.trips).collect()[0]
    assert (longest["id_viagem"], longest["duracao_dias"], longest["valor_total"]) == \
        ("003", 383, Decimal("0.00"))
    assert rows(q.longest_paid_trips_of(feed.trips), 3) == [
        ("001", 4, Decimal("1710.00")), ("002", 0, Decimal("100.00")), ("005", None, Decimal("15.01"))]
    gold = q.gold_payments_by_agency_of(feed.trips, feed.payments)
    assert rows(q.top_paying_agencies_of(gold), 3) == [
        ("MINISTERIO A", 4, Decimal("1834.50")), ("Ministério B", 1, Decimal("60.00"))]
    assert rows(q.avg_by_payment_type_of(feed.payments), 3) == [
        ("DIÁRIAS", Decimal("667.250000"), 3), ("PASSAGEM", Decimal("500.000000"), 1),
        ("RESTITUIÇÃO", Decimal("60.000000"), 1)]
    assert rows(q.legs_by_transport_mode_of(feed.legs), 2) == [("Aéreo", 3), ("Veículo Oficial", 1)]
    assert rows(q.top_destination_states_of(feed.legs), 2) == [("SAO PAULO", 2), ("Distrito Federal", 1)]


def test_formatted_columns(feed):
    r = q.longest_paid_trips_of(feed.trips).collect()
    assert [x["valor_total_formatado"] for x in r] == ["R$ 1.710,00", "R$ 100,00", "R$ 15,01"]
    assert [x["rotulo"] for x in r] == ["4 dias", "0 dias", None]


BREAKING_CHANGES = {
    "second trip 001": dict(trips=TRIPS + [dict(TRIPS[0])]),
    "second trip '001 '": dict(trips=TRIPS + [dict(TRIPS[0], id_viagem="001 ")]),
    "second leg (001, 1)": dict(legs=LEGS + [dict(LEGS[0])]),
    "negative per diem": dict(trips=TRIPS[:-1] + [dict(TRIPS[0], id_viagem="010", valor_diarias="-1,00")]),
    "negative payment": dict(payments=PAYMENTS + [dict(PAYMENTS[0], valor="-1,00")]),
    "negative fare": dict(tickets=TICKETS + [dict(TICKETS[0], valor_passagem="-1,00")]),
    "negative fee": dict(tickets=TICKETS + [dict(TICKETS[0], taxa_servico="-1,00")]),
    "negative per-diem count": dict(legs=LEGS + [dict(LEGS[0], sequencia_trecho="9", numero_diarias="-1,00")]),
    "21-character id": dict(trips=TRIPS + [dict(TRIPS[0], id_viagem="1" * 21)]),
    "amount abc": dict(trips=TRIPS + [dict(TRIPS[0], id_viagem="011", valor_diarias="abc")]),
    "amount too large": dict(trips=TRIPS + [dict(TRIPS[0], id_viagem="012", valor_diarias="100.000.000,00")]),
    "impossible date": dict(trips=TRIPS + [dict(TRIPS[0], id_viagem="013", data_inicio="31/02/2025")]),
    "negative sequence": dict(legs=LEGS + [dict(LEGS[0], sequencia_trecho="-1")]),
}


BROKEN_RULES = {
    "second trip 001": ("silver_viagem", "primary_key"),
    "second trip '001 '": ("silver_viagem", "primary_key"),
    "second leg (001, 1)": ("silver_trecho", "unique_sequence"),
    "negative per diem": ("silver_viagem", "non_negative"),
    "negative payment": ("silver_pagamento", "non_negative"),
    "negative fare": ("silver_passagem", "non_negative"),
    "negative fee": ("silver_passagem", "non_negative"),
    "negative per-diem count": ("silver_trecho", "non_negative"),
    "21-character id": ("silver_viagem", "max_length"),
    "amount abc": ("silver_viagem", "convertible"),
    "amount too large": ("silver_viagem", "convertible"),
    "impossible date": ("silver_viagem", "convertible"),
    "negative sequence": ("silver_trecho", "convertible"),
}


@pytest.mark.parametrize("case", sorted(BREAKING_CHANGES))
def test_each_breach_is_reported_under_its_rule(spark, case):
    assert broken_rules(feed_of(spark, **BREAKING_CHANGES[case])) == {BROKEN_RULES[case]}


def test_unchecked_negative_amounts_load(spark):
    trips = TRIPS + [dict(TRIPS[0], id_viagem="020", valor_passagens="-1,00", valor_devolucao="-1,00",
                          valor_outros_gastos="-1,00")]
    assert not broken_rules(feed_of(spark, trips=trips))
