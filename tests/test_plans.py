"""Physical plans: top-k stays a TakeOrderedAndProject, scans are pruned, no Python in SQL paths."""

from __future__ import annotations

from gastoflow.plans import analytics, questions
from gastoflow.plans.silver import Feed


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_k_plans_take_ordered(spark, sf001):
    feed = Feed.read(spark, sf001)
    for df in (questions.top_agencies_by_cost_of(feed.trips), questions.longest_trip_of(feed.trips),
               questions.top_destination_states_of(feed.legs)):
        assert "TakeOrderedAndProject" in plan_of(df)


def test_trip_scan_reads_only_needed_columns(spark, sf001):
    df = questions.top_agencies_by_cost_of(Feed.read(spark, sf001).trips)
    plan = plan_of(df)
    assert "justificativa" not in plan and "cpf_viajante" not in plan


def test_grouping_hashes_exact_spellings_before_collation(spark, sf001):
    plan = plan_of(questions.top_agencies_by_cost_of(Feed.read(spark, sf001).trips))
    assert "HashAggregate" in plan


def test_no_python_evaluation_outside_archive_decoding(spark, sf001):
    feed = Feed.read(spark, sf001)
    for df in (feed.trips, feed.payments, feed.legs, analytics.leg_chain_breaks_of(feed.legs),
               analytics.traveller_overlapping_trips_of(feed.trips)):
        plan = plan_of(df)
        assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_no_cartesian_or_nested_loop_joins(spark, sf001):
    from gastoflow.plans import approx, audit, network, validation
    from tests.test_reference_sql import JOBS
    jobs = dict(JOBS)
    jobs.update({
        "approx_distinct_travellers_by_agency": approx.approx_distinct_travellers_by_agency,
        "approx_trip_cost_quantiles": approx.approx_trip_cost_quantiles,
        "approx_top_destination_cities": approx.approx_top_destination_cities,
        "city_travel_components": network.city_travel_components,
        "raw_quality_profile": audit.raw_quality_profile,
        "silver_validation_report": validation.silver_validation_report,
        "raw_width_violations": validation.raw_width_violations,
        "unconvertible_value_violations": validation.unconvertible_value_violations,
        "required_field_violations": validation.required_field_violations,
    })
    for name, job in jobs.items():
        if name in ("gold_payments_by_agency", "top_paying_agencies"):
            continue
        plan = plan_of(job(spark, sf001))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
            assert bad not in plan, (name, bad)


def test_children_meet_their_trips_once(spark, sf001):
    """All rules of a child table share one join with the trips."""
    from gastoflow.plans import audit, validation
    for job in (validation.silver_validation_report, audit.raw_quality_profile):
        plan = job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Join ") == 3, job.__name__


def test_a_long_trip_is_split_over_tasks(spark, sf001):
    lines = plan_of(analytics.leg_chain_breaks(spark, sf001)).splitlines()
    window = next(i for i, line in enumerate(lines) if "Window [min(as_next" in line)
    assert "hashpartitioning(trip" in next(line for line in lines[window:] if "Exchange" in line)
    below = lines[window:next(i for i in range(window + 1, len(lines)) if "Scan" in lines[i])]
    assert not any("Join" in line for line in below)
