"""Jobs without a fixed answer, checked on the sf0.01 tables against exact computations:
sketch error bounds, network laws, and the cost model's held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from gastoflow.functions.text import ci
from gastoflow.plans import approx, estimate, network
from gastoflow.plans.silver import Feed


@pytest.fixture(scope="module")
def feed(spark, sf001):
    return Feed.read(spark, sf001)


def test_distinct_travellers_within_five_percent(spark, sf001, feed):
    est = {r["orgao"]: r for r in approx.approx_distinct_travellers_by_agency(spark, sf001).collect()}
    exact = feed.trips.where(F.col("nome_viajante").isNotNull()).groupBy(
        ci(F.col("nome_orgao_superior")).alias("k")).agg(
        F.min("nome_orgao_superior").alias("orgao"), F.count_distinct("nome_viajante").alias("n"),
        F.count(F.lit(1)).alias("trips")).collect()
    assert len(est) == len(exact)
    for r in exact:
        assert est[r["orgao"]]["qtd_viagens"] == r["trips"]
        assert abs(est[r["orgao"]]["viajantes_aprox"] - r["n"]) <= 0.05 * r["n"]


def test_quantiles_within_rank_bounds(spark, sf001, feed):
    got = {r["orgao"]: r for r in approx.approx_trip_cost_quantiles(spark, sf001).collect()}
    groups = feed.trips.groupBy(ci(F.col("nome_orgao_superior")).alias("k")).agg(
        F.min("nome_orgao_superior").alias("orgao"), F.collect_list("valor_total").alias("v")).collect()
    for g in groups:
        orgao, vals = g["orgao"], sorted(g["v"])
        n = len(vals)
        assert got[orgao]["qtd_viagens"] == n
        for col, q in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == got[orgao][col]]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1.0, 0.01 * n)


def test_top_cities_meet_frequency_bounds(spark, sf001, feed):
    got = approx.approx_top_destination_cities(spark, sf001).collect()
    legs = feed.legs.where(F.col("destino_cidade").isNotNull() & F.col("destino_uf").isNotNull())
    exact = legs.groupBy(ci(F.col("destino_cidade")).alias("c"), ci(F.col("destino_uf")).alias("u")).agg(
        F.min("destino_cidade").alias("cidade"), F.min("destino_uf").alias("uf"),
        F.count(F.lit(1)).alias("n")).collect()
    total = sum(r["n"] for r in exact)
    counts = {(r["cidade"], r["uf"]): r["n"] for r in exact}
    twentieth = sorted(counts.values(), reverse=True)[min(19, len(counts) - 1)]
    returned = {(r["destino_cidade"], r["destino_uf"]): r["qtd_aprox"] for r in got}
    assert len(returned) <= 20
    for city, est in returned.items():
        assert abs(est - counts[city]) <= 0.001 * total
        assert counts[city] >= twentieth - 0.002 * total
    for city, n in counts.items():
        if n > 0.01 * total:
            assert city in returned


def test_components_join_exactly_the_linked_cities(spark, feed):
    nodes, edges = network.city_graph(feed.legs)
    comps = {r["id"]: r["component"] for r in
             network.connected_components(nodes.select("id"), edges).collect()}
    parent = {n: n for n in comps}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for r in edges.collect():
        a, b = find(r["src"]), find(r["dst"])
        parent[max(a, b)] = min(a, b)
    assert all(comps[n] == find(n) for n in comps)


def test_city_rank_solves_the_rank_equation(spark, feed):
    nodes, edges = network.city_graph(feed.legs)
    ids = [r["id"] for r in nodes.collect()]
    ix = {v: i for i, v in enumerate(ids)}
    n = len(ids)
    W = np.zeros((n, n))
    for r in edges.collect():
        W[ix[r["src"]], ix[r["dst"]]] += r["w"]
    out = W.sum(1)
    P = np.where(out[:, None] > 0, W / np.maximum(out[:, None], 1), 0)
    ranks = {r["id"]: r["rank"] for r in network.pagerank(nodes.select("id"), edges).collect()}
    r = np.array([ranks[i] for i in ids])
    rhs = 0.15 / n + 0.85 * (P.T @ r + r[out == 0].sum() / n)
    assert abs(r.sum() - 1) < 1e-9 and np.abs(r - rhs).max() < 1e-9


def test_cost_estimate_beats_agency_median(spark, sf001, feed):
    est = estimate.pending_trip_cost_estimate(spark, sf001)
    rows = est.collect()
    assert len({r["id_viagem"] for r in rows}) == len(rows)
    assert all(r["estimativa"] >= 0 for r in rows)
    trips = feed.trips
    held = trips.where((F.col("valor_total") > 0) & F.col("id_viagem").endswith("7"))
    pending = trips.where(F.col("valor_diarias").isNull() & F.col("valor_passagens").isNull()
                          & F.col("valor_devolucao").isNull() & F.col("valor_outros_gastos").isNull())
    assert {r["id_viagem"] for r in rows} == {r[0] for r in held.union(pending).select("id_viagem").collect()}
    train = trips.where((F.col("valor_total") > 0) & ~F.col("id_viagem").endswith("7"))
    med = train.groupBy(ci(F.col("nome_orgao_superior")).alias("k")).agg(
        F.median(F.col("valor_total").cast("double")).alias("m"))
    test = est.where("conjunto = 'teste'").join(held, "id_viagem")
    scored = test.join(med, ci(test["nome_orgao_superior"]) == med["k"], "left")
    model_mae, base_mae = scored.agg(
        F.avg(F.abs(F.col("estimativa") - F.col("valor_total"))),
        F.avg(F.abs(F.col("m") - F.col("valor_total")))).first()
    assert model_mae <= 0.85 * base_mae
