"""Each job against its reference SQL, run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import duckdb
import pytest

from gastoflow.plans import analytics, archive_jobs, audit, questions, refresh, silver, validation
from gastoflow.plans.reference_sql import REFERENCE_SQL, REFERENCE_SQL_WITHOUT_IDS
from tests.conftest import as_multiset

JOBS = {
    "silver_trips": silver.silver_trips,
    "silver_payments": silver.silver_payments,
    "silver_tickets": silver.silver_tickets,
    "silver_legs": silver.silver_legs,
    "top_agencies_by_cost": questions.top_agencies_by_cost,
    "top_destinations_by_avg_cost": questions.top_destinations_by_avg_cost,
    "longest_trip": questions.longest_trip,
    "longest_paid_trips": questions.longest_paid_trips,
    "gold_payments_by_agency": refresh.gold_payments_by_agency,
    "top_paying_agencies": refresh.top_paying_agencies,
    "avg_by_payment_type": questions.avg_by_payment_type,
    "legs_by_transport_mode": questions.legs_by_transport_mode,
    "top_destination_states": questions.top_destination_states,
    "trip_status_summary": analytics.trip_status_summary,
    "cost_by_job_title": analytics.cost_by_job_title,
    "top_travellers_by_cost": analytics.top_travellers_by_cost,
    "state_flow_matrix": analytics.state_flow_matrix,
    "urgent_trip_share": analytics.urgent_trip_share,
    "refund_rate_by_agency": analytics.refund_rate_by_agency,
    "agency_duration_stats": analytics.agency_duration_stats,
    "unpaid_trips": analytics.unpaid_trips,
    "trip_leg_counts": analytics.trip_leg_counts,
    "ticket_route_fares": analytics.ticket_route_fares,
    "payments_by_paying_unit": analytics.payments_by_paying_unit,
    "duplicate_payment_lines": analytics.duplicate_payment_lines,
    "orphan_child_rows": validation.orphan_child_rows,
    "trip_destinations_exploded": analytics.trip_destinations_exploded,
    "archive_delivery_log": archive_jobs.archive_delivery_log,
    "agency_cost_reconciliation": analytics.agency_cost_reconciliation,
    "payer_agency_mismatch": analytics.payer_agency_mismatch,
    "payment_type_by_agency": analytics.payment_type_by_agency,
    "leg_per_diem_rate": analytics.leg_per_diem_rate,
    "ticket_advance_days": analytics.ticket_advance_days,
    "legs_by_month_and_mode": analytics.legs_by_month_and_mode,
    "early_start_trips": analytics.early_start_trips,
    "agency_monthly_costs": analytics.agency_monthly_costs,
    "agency_cumulative_spend": analytics.agency_cumulative_spend,
    "international_legs": analytics.international_legs,
    "agency_name_variants": analytics.agency_name_variants,
    "daily_trips_in_progress": analytics.daily_trips_in_progress,
    "traveller_overlapping_trips": analytics.traveller_overlapping_trips,
    "silver_dropped_rows": audit.silver_dropped_rows,
    "destination_city_costs": analytics.destination_city_costs,
    "trip_cost_outliers": analytics.trip_cost_outliers,
    "leg_chain_breaks": analytics.leg_chain_breaks,
    "trip_key_violations": validation.trip_key_violations,
    "leg_sequence_violations": validation.leg_sequence_violations,
    "negative_amount_violations": validation.negative_amount_violations,
    "raw_quality_profile": audit.raw_quality_profile,
    "silver_validation_report": validation.silver_validation_report,
}

# Jobs that keep working when Silver rules are broken, checked on the odd tables
# (nulls, repeated rows, repeated keys) as well.
ODD_CHECKED = ["silver_validation_report", "raw_quality_profile", "trip_key_violations", "leg_sequence_violations", "orphan_child_rows",
               "silver_dropped_rows", "duplicate_payment_lines", "top_agencies_by_cost",
               "trip_status_summary", "agency_name_variants", "state_flow_matrix",
               "traveller_overlapping_trips", "leg_chain_breaks"]


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ("raw_viagem", "raw_pagamento", "raw_passagem", "raw_trecho", "landing_archives"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, sf001, duck, name):
    got = JOBS[name](spark, sf001)
    want = duck.execute(REFERENCE_SQL[name]).fetchall()
    assert len(got.columns) == len(duck.execute(REFERENCE_SQL[name]).description)
    assert as_multiset(got.collect()) == as_multiset(want)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL_WITHOUT_IDS))
def test_silver_children_match_reference_sql(spark, sf001, duck, name):
    sql, id_col = REFERENCE_SQL_WITHOUT_IDS[name]
    df = JOBS[name](spark, sf001)
    ids = df.select(id_col).collect()
    assert len({r[0] for r in ids}) == len(ids) and all(r[0] is not None for r in ids)
    assert as_multiset(df.drop(id_col).collect()) == as_multiset(duck.execute(sql).fetchall())


def test_ranked_outputs_keep_reference_order(spark, sf001, duck):
    for name in ("top_agencies_by_cost", "longest_paid_trips", "avg_by_payment_type",
                 "legs_by_transport_mode", "top_destination_states", "top_travellers_by_cost"):
        got = [tuple(r) for r in JOBS[name](spark, sf001).collect()]
        want = duck.execute(REFERENCE_SQL[name]).fetchall()
        assert [r[0] for r in got] == [r[0] for r in want], name


@pytest.fixture(scope="module")
def duck_odd():
    import os
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    con = duckdb.connect()
    for t in ("raw_viagem", "raw_pagamento", "raw_passagem", "raw_trecho", "landing_archives"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{odd}/{t}.parquet')")
    return con, odd


@pytest.mark.parametrize("name", ODD_CHECKED)
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, name):
    con, odd = duck_odd
    got = JOBS[name](spark, odd)
    assert as_multiset(got.collect()) == as_multiset(con.execute(REFERENCE_SQL[name]).fetchall())
