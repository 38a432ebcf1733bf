"""Silver kept up to date delivery by delivery.  All archive contents are made up for the test."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gastoflow.plans import deliveries as d
from gastoflow.plans.layers import Warehouse
from gastoflow.plans.validation import ValidationError
from gastoflow.schemas import raw_column_names
from tests.test_archives import full_archive, landing, trip_row

A, B = "landing/2025/01/a.zip", "landing/2025/02/b.zip"


def payment_row(trip, value):
    values = {"id_viagem": trip, "tipo_pagamento": "DIÁRIAS", "valor": value}
    return [values.get(c, "") for c in raw_column_names("raw_pagamento")]


def archive(trips, payments=()):
    return full_archive({"raw_viagem": [trip_row(i, "Org", cost) for i, cost in trips],
                         "raw_pagamento": [payment_row(*p) for p in payments], "raw_passagem": [], "raw_trecho": []})


def history(spark):
    return landing(spark, [
        (5, A, datetime(2025, 2, 1), archive([("x", "1,00"), ("y", "2,00")], [("X ", "1,00"), ("x", "0,50"), ("z", "9,00")])),
        (4, B, datetime(2025, 3, 1), archive([("Y", "20,00")], [("y", "7,00")])),
        (3, A, datetime(2025, 4, 1), archive([("x", "1,00")], [("x", "3,00")])),   # withdraws y
        (2, B, datetime(2025, 5, 1), archive([("w", "4,00")])),                    # withdraws Y
        (1, A, datetime(2025, 6, 1), archive([("x", "5,00"), ("y", "2,00")])),     # corrects x, y returns
    ])


def state(warehouse):
    return sorted((r["id_viagem"], r["archive_path"], r["valor_total"], r["qtd_pagamentos"], r["total_pago"])
                  for r in d.trip_contents_of(warehouse).collect())


@pytest.mark.parametrize("merged", [d.MERGED_RUNS, 2])
def test_corrections_and_withdrawals(spark, scratch_dir, monkeypatch, merged):
    """Also when the tables of every second run are merged."""
    monkeypatch.setattr(d, "MERGED_RUNS", merged)
    w = Warehouse(spark, scratch_dir, f"deliveries_steps_{merged}")
    expected = [
        [("x", A, 1, 2, Decimal("1.5")), ("y", A, 2, 0, 0)],
        [("Y", B, 20, 1, 7), ("x", A, 1, 2, Decimal("1.5"))],
        [("Y", B, 20, 1, 7), ("x", A, 1, 1, 3)],
        [("w", B, 4, 0, 0), ("x", A, 1, 1, 3)],
        [("w", B, 4, 0, 0), ("x", A, 5, 0, 0), ("y", A, 2, 0, 0)],
    ]
    for month, rows in enumerate(expected, start=2):
        d.apply_deliveries(history(spark).where(F.month("received_at") <= month), w)
        assert state(w) == rows
    assert len([t for t in w.published().folders if t.startswith("silver_viagem_run")]) == (5 if merged > 5 else 2)
    assert w.table("silver_pagamento").count() == 0
    ids = d.delivered(w, "silver_pagamento").select("id_pagamento")
    assert ids.distinct().count() == ids.count() == 4

    together = Warehouse(spark, scratch_dir + "/together", f"deliveries_together_{merged}")
    d.apply_deliveries(history(spark), together)
    assert state(together) == expected[-1]

    versions = d.trip_versions_of(w.table("deliveries"), d.delivered(w, "silver_viagem")).collect()
    months = sorted((r["id_viagem"], r["versao"], r["valido_de"].month, r["valido_ate"] and r["valido_ate"].month) for r in versions)
    assert months == [("Y", 2, 3, 5), ("w", 1, 5, None), ("x", 1, 2, 6), ("x", 2, 6, None), ("y", 1, 2, 3), ("y", 3, 6, None)]


def test_known_costs_by_age(spark, scratch_dir):
    """What arrives on the first of a month is known at the end of that month, not of the one before."""
    w = Warehouse(spark, scratch_dir, "deliveries_triangle")
    d.apply_deliveries(history(spark), w)
    got = d.cost_posting_triangle_of(w.table("deliveries"), d.delivered(w, "silver_viagem")).orderBy("mes", "idade").collect()
    assert [(r["mes"].month, r["idade"], r["qtd_viagens"], int(r["custo_conhecido"]), r["qtd_custo_zero"]) for r in got] == [
        (1, 0, 0, 0, 0), (1, 1, 2, 3, 0), (1, 2, 1, 1, 0), (1, 3, 1, 1, 0), (1, 4, 1, 1, 0), (1, 5, 2, 7, 0),
        (2, 0, 0, 0, 0), (2, 1, 1, 20, 0), (2, 2, 1, 20, 0), (2, 3, 1, 4, 0), (2, 4, 1, 4, 0)]
    assert [r["parcela"] for r in got] == [0, 3 / 7, 1 / 7, 1 / 7, 1 / 7, 1, 0, 5, 5, 1, 1]


def test_a_broken_delivery_stops_the_run(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir, "deliveries_broken")
    twice = landing(spark, [(9, B, datetime(2025, 3, 15), archive([("q", "1,00"), ("Q", "1,00")]))])
    with pytest.raises(ValidationError, match="delivery 9 .*primary_key"):
        d.apply_deliveries(history(spark).unionByName(twice), w)
    assert sorted(r[0] for r in w.table("deliveries").select("archive_id").collect()) == [4, 5]
    assert [r[0] for r in state(w)] == ["Y", "x"]


def test_no_deliveries(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir, "deliveries_none")
    d.apply_deliveries(landing(spark, []), w)
    assert state(w) == []


def test_costs_by_year(spark):
    trips = spark.createDataFrame([("Órgão", 2023, "2"), ("orgao", 2024, "3"), ("orgao", 2026, "1"), ("Zero", 2023, "0"), ("Zero", 2024, "1")],
                                  "nome_orgao_superior string, y int, v string") \
        .withColumn("archive_path", F.format_string("landing/%d/01/a.zip", "y")).withColumn("valor_total", F.col("v").cast("decimal(12,2)"))
    got = {(r["orgao"], r["ano"]): (r["custo_total"], r["custo_ano_anterior"], r["variacao"]) for r in d.agency_yearly_costs_of(trips).collect()}
    assert got == {("orgao", 2023): (2, None, None), ("orgao", 2024): (3, 2, 0.5), ("orgao", 2026): (1, None, None),
                   ("Zero", 2023): (0, None, None), ("Zero", 2024): (1, 0, None)}


def test_open_versions_are_the_current_trips(spark, sf0001):
    current = d.incremental_silver_refresh(spark, sf0001).select("id_viagem", "valor_total")
    still_open = d.trip_version_history(spark, sf0001).where("valido_ate IS NULL").select("id_viagem", "valor_total")
    assert sorted(map(tuple, current.collect())) == sorted(map(tuple, still_open.collect())) != []
    yearly = d.agency_yearly_costs(spark, sf0001).agg(F.sum("custo_total"), F.sum("qtd_viagens")).first()
    assert tuple(yearly) == tuple(current.agg(F.sum("valor_total"), F.count("*")).first())
