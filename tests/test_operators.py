"""Operators against brute-force versions on small inputs built here (odd rows included)."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
from pyspark.sql import functions as F

from gastoflow.operators.collation import canonicalize, ci_count, ci_group, ci_sum
from gastoflow.operators.graph import connected_components, pagerank
from gastoflow.operators.intervals import overlapping_pairs
from gastoflow.plans.analytics import daily_trips_in_progress_of, leg_chain_breaks_of
from gastoflow.plans.approx import approx_distinct_travellers_by_agency_of, approx_trip_cost_quantiles_of


def test_ci_group_merges_variants_and_keeps_null_group(spark):
    df = spark.createDataFrame(
        [("São Paulo", 1), ("SAO PAULO ", 2), ("são paulo", 3), ("Recife", 4), (None, 5), (None, 6)],
        "k string, v int")
    got = {r["k"]: (r["n"], r["s"]) for r in
           ci_group(df, ["k"], [ci_count("n"), ci_sum("v", "s", "bigint")]).collect()}
    assert got == {"SAO PAULO ": (3, 6), "Recife": (1, 4), None: (2, 11)}


def test_canonicalize_maps_every_spelling_to_its_group(spark):
    df = spark.createDataFrame([("b",), ("B",), ("á",), ("A ",), (None,)], "k string")
    got = sorted((r["k"] is None, r["k"] or "") for r in canonicalize(df, ["k"]).collect())
    assert got == [(False, "A "), (False, "A "), (False, "B"), (False, "B"), (True, "")]


def test_overlapping_pairs_equal_brute_force(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(120):
        start = date(2025, 1, 1) + timedelta(days=rnd.randint(0, 40))
        rows.append((f"{i:04d}", rnd.choice(["Ana", "ANA", "Bia", "Caio "]), start,
                     start + timedelta(days=rnd.randint(0, 6))))
    df = spark.createDataFrame(rows, "id string, who string, s date, e date")
    got = {(min(r["a_id"], r["b_id"]), max(r["a_id"], r["b_id"])) for r in
           overlapping_pairs(df, "who", "id", "s", "e").collect()}
    norm = {"Ana": "ana", "ANA": "ana", "Bia": "bia", "Caio ": "caio"}
    want = {(a[0], b[0]) for a in rows for b in rows
            if a[0] < b[0] and norm[a[1]] == norm[b[1]] and max(a[2], b[2]) <= min(a[3], b[3])}
    assert got == want


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(60)]
    edges = [(rnd.choice(nodes), rnd.choice(nodes)) for _ in range(45)]
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    comp_min = {}
    for n in nodes:
        comp_min.setdefault(find(n), []).append(n)
    want = {n: min(comp_min[find(n)]) for n in nodes}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "id string"),
                               spark.createDataFrame(edges, "src string, dst string"))
    assert {r["id"]: r["component"] for r in got.collect()} == want


def test_pagerank_equals_dense_solution(spark):
    rnd = random.Random(11)
    n = 25
    ids = [f"c{i:02d}" for i in range(n)]
    edges = {}
    for _ in range(60):
        a, b = rnd.randrange(n), rnd.randrange(n - 5)       # the last five nodes never link out
        edges[(a, b)] = edges.get((a, b), 0) + rnd.randint(1, 3)
    W = np.zeros((n, n))
    for (a, b), w in edges.items():
        W[a, b] = w
    out = W.sum(1)
    P = np.where(out[:, None] > 0, W / np.maximum(out[:, None], 1), 0)
    A = np.eye(n) - 0.85 * (P.T + np.outer(np.ones(n), (out == 0)) / n)
    r = np.linalg.solve(A, np.full(n, 0.15 / n))
    got = pagerank(spark.createDataFrame([(i,) for i in ids], "id string"),
                   spark.createDataFrame([(ids[a], ids[b], float(w)) for (a, b), w in edges.items()],
                                         "src string, dst string, w double"))
    ranks = {x["id"]: x["rank"] for x in got.collect()}
    assert abs(sum(ranks.values()) - 1) < 1e-12
    assert max(abs(ranks[ids[i]] - r[i]) for i in range(n)) < 1e-10


def test_daily_trips_in_progress_equals_counting(spark):
    rnd = random.Random(2)
    rows = []
    for i in range(80):
        s = date(2025, 1, 1) + timedelta(days=rnd.randint(0, 30))
        e = s + timedelta(days=rnd.randint(-2, 5))           # some end before they start
        rows.append((str(i), s, e if rnd.random() > 0.1 else None))
    df = spark.createDataFrame(rows, "id_viagem string, data_inicio date, data_fim date")
    got = {r["dia"]: r["viagens_em_curso"] for r in daily_trips_in_progress_of(df).collect()}
    valid = [(s, e) for _, s, e in rows if e is not None and e >= s]
    lo, hi = min(s for s, _ in valid), max(e for _, e in valid)
    want = {lo + timedelta(days=d): sum(1 for s, e in valid if s <= lo + timedelta(days=d) <= e)
            for d in range((hi - lo).days + 1)}
    assert got == want


def test_leg_chain_breaks_cross_buckets(spark):
    rnd = random.Random(9)
    rows = []
    for trip in ("A", "B"):
        seqs = sorted(rnd.sample(range(1, 60), 25))
        for s in seqs:
            rows.append((trip, s, rnd.choice(["x", "X", "y"]), "UF", rnd.choice(["x", "y"]), "uf "))
    df = spark.createDataFrame(rows, "id_viagem string, sequencia_trecho int, destino_cidade string, "
                                     "destino_uf string, origem_cidade string, origem_uf string")
    got = {(r["id_viagem"], r["sequencia_trecho"], r["proxima_sequencia"])
           for r in leg_chain_breaks_of(df, bucket_size=7).collect()}
    want = set()
    for trip in ("A", "B"):
        legs = sorted(r for r in rows if r[0] == trip)
        for a, b in zip(legs, legs[1:]):
            if a[2].lower() != b[4].lower():
                want.add((trip, a[1], b[1]))
    assert got == want


def test_sketch_estimates_within_bounds(spark):
    rnd = random.Random(4)
    rows = [(f"T{i}", rnd.choice(["Org A", "ORG A", "Org B"]), f"P{rnd.randint(0, 3000)}",
             Decimal(rnd.randint(-500, 900000)) / 100) for i in range(20000)]
    trips = spark.createDataFrame(rows, "id_viagem string, nome_orgao_superior string, "
                                        "nome_viajante string, valor_total decimal(12,2)")
    est = {r["orgao"]: r["viajantes_aprox"] for r in approx_distinct_travellers_by_agency_of(trips).collect()}
    exact_a = len({r[2] for r in rows if r[1].lower() == "org a"})
    assert abs(est["ORG A"] - exact_a) <= 0.05 * exact_a
    q = {r["orgao"]: r for r in approx_trip_cost_quantiles_of(trips).collect()}
    values = sorted(r[3] for r in rows if r[1] == "Org B")
    n = len(values)
    for col, p in (("p50", 0.5), ("p90", 0.9), ("p99", 0.99)):
        ranks = [i + 1 for i, v in enumerate(values) if v == q["Org B"][col]]
        assert ranks and min(abs(r - p * n) for r in ranks) <= max(1, 0.01 * n)


def test_ci_group_equals_brute_force_on_generated_variants(spark):
    import unicodedata

    from hypothesis import given, settings
    from hypothesis import strategies as st

    letters = st.sampled_from(list("aAeEcCáÁéÉçÇ"))
    words = st.builds(lambda w, pad: w + " " * pad, st.text(letters, min_size=1, max_size=3),
                      st.integers(0, 2))

    def key(s):
        base = unicodedata.normalize("NFD", s.rstrip(" ").lower())
        return "".join(ch for ch in base if not unicodedata.combining(ch))

    @settings(max_examples=4, deadline=None)
    @given(st.lists(st.tuples(words, st.integers(-5, 5)), min_size=1, max_size=60))
    def check(rows):
        df = spark.createDataFrame(rows, "k string, v int")
        got = {r["k"]: (r["n"], r["s"]) for r in
               ci_group(df, ["k"], [ci_count("n"), ci_sum("v", "s", "bigint")]).collect()}
        want = {}
        for k, v in rows:
            shown, n, s = want.get(key(k), (k, 0, 0))
            want[key(k)] = (min(shown, k), n + 1, s + v)
        assert got == {shown: (n, s) for shown, n, s in want.values()}

    check()
