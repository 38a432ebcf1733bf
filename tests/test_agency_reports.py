"""Agency and traveller reports: reference SQL on the test tables, and odd cases made up for the test."""

from datetime import date
from decimal import Decimal

import duckdb
import pytest

from gastoflow.plans import agency_reports
from gastoflow.plans.agency_reports import agency_fare_savings_of, traveller_registry_of
from gastoflow.plans.agency_reports_sql import AGENCY_REPORTS_SQL
from gastoflow.plans.silver import conform, type_trips
from gastoflow.schemas import RAW_TABLES
from tests.conftest import as_multiset
from tests.test_golden import raw_frame


@pytest.mark.parametrize("name", sorted(AGENCY_REPORTS_SQL))
def test_matches_reference_sql(spark, sf001, name):
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    got = getattr(agency_reports, name)(spark, sf001).collect()
    assert got and as_multiset(got) == as_multiset(con.execute(AGENCY_REPORTS_SQL[name]).fetchall())


def test_usual_fares(spark):
    """Of an even number of fares the middle two count half each; a return ticket is another route."""
    trips = raw_frame(spark, "raw_viagem", [dict(id_viagem="1", nome_orgao_superior="Órgão"), dict(id_viagem="2", nome_orgao_superior="orgao ")])
    fare = lambda trip, value, **more: dict(id_viagem=trip, uf_origem_ida="São Paulo", valor_passagem=value) | more
    tickets = raw_frame(spark, "raw_passagem", [
        fare("1", "100,00"), fare("1 ", "100,01", uf_origem_ida=" SAO PAULO "), fare("2", "1.000,00", cidade_origem_volta="x"),
        fare("2", ""), fare("none", "1,00")])
    rows = agency_fare_savings_of(conform(type_trips(trips), "silver_viagem"), tickets).collect()
    # usual is 100.005, so half a cent too much was paid, which rounds up to one
    assert [tuple(r) for r in rows] == [("orgao", 3, Decimal("1200.01"), 1, Decimal("0.01"))]


def test_people_who_share_a_name(spark):
    row = lambda trip, name, cpf, start, job, agency="A": dict(
        id_viagem=trip, nome_viajante=name, cpf_viajante=cpf, data_inicio=start, cargo=job, nome_orgao_superior=agency)
    trips = raw_frame(spark, "raw_viagem", [
        row("1", "Ana", "***.1", "01/01/2025", "old"), row("2", "ANA ", " ***.1", "02/01/2025", ""), row("3", "ana", "***.2", "", "x"),
        row("4", "Ana", " ", "", "a", "B"), row("5", "Ana", "", "", "b", "b "), row("6", "", "***.1", "", "nobody")])
    got = {(r["nome_viajante"], r["cpf_viajante"]): tuple(r)[2:] for r in traveller_registry_of(trips).collect()}
    assert got == {
        ("ANA", "***.1"): (2, 2, 0, 1, date(2025, 1, 1), date(2025, 1, 2), None),
        ("ANA", "***.2"): (2, 1, 0, 1, None, None, "x"),
        ("ANA", None): (2, 2, 0, 1, None, None, "b")}
