"""Payments against payment orders: reference SQL on the test tables."""

import duckdb

from gastoflow.plans.payment_orders import payment_order_reconciliation
from gastoflow.plans.payment_orders_sql import PAYMENT_ORDER_RECONCILIATION_SQL
from gastoflow.schemas import RAW_TABLES
from tests.conftest import as_multiset


def test_reconciliation_matches_reference_sql(spark, sf001):
    con = duckdb.connect()
    for t in (*RAW_TABLES, "ordens_bancarias"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    got = payment_order_reconciliation(spark, sf001).select(
        "id_viagem", "tipo", "qtd_pagamentos", "total_pago", "qtd_ordens", "total_ordens", "diferenca", "motivo").collect()
    assert {r["motivo"] for r in got} and as_multiset(got) == as_multiset(con.execute(PAYMENT_ORDER_RECONCILIATION_SQL).fetchall())
