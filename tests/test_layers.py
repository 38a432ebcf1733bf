"""Stored layers: validated refresh, Gold table against view, quarantine, trip merge, streaming."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from gastoflow.plans.archive_jobs import archive_trip_upsert_into, archive_to_raw_load_into
from gastoflow.plans.layers import Warehouse
from gastoflow.plans.quarantine import quarantine_load
from gastoflow.plans.refresh import GOLD_VIEW, publish_gold, silver_refresh_from
from gastoflow.plans.validation import ValidationError
from gastoflow.schemas import RAW_TABLES, SILVER_TABLES
from gastoflow.sources.raw import RawTables, read_archives, read_raw
from gastoflow.streaming.ingest import ingest_available
from tests.test_golden import BREAKING_CHANGES, LEGS, PAYMENTS, TICKETS, TRIPS, raw_frame


def golden_raw(spark, trips=TRIPS, legs=LEGS):
    return RawTables(raw_frame(spark, "raw_viagem", trips), raw_frame(spark, "raw_pagamento", PAYMENTS),
                     raw_frame(spark, "raw_passagem", TICKETS), raw_frame(spark, "raw_trecho", legs))


def counts(warehouse):
    return {t: warehouse.table(t).count() for t in SILVER_TABLES}


def test_refresh_is_idempotent_and_all_or_nothing(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir, "golden_refresh")
    first = {r["table_name"]: r["rows_written"] for r in silver_refresh_from(spark, golden_raw(spark), w).collect()}
    assert first == {"silver_viagem": 5, "silver_pagamento": 5, "silver_passagem": 2, "silver_trecho": 5}
    silver_refresh_from(spark, golden_raw(spark), w)
    assert counts(w) == first
    broken = golden_raw(spark, legs=LEGS + [dict(LEGS[0])])
    with pytest.raises(ValidationError):
        silver_refresh_from(spark, broken, w)
    assert counts(w) == first


def test_gold_view_follows_silver_and_table_does_not(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir, "golden_gold")
    silver_refresh_from(spark, golden_raw(spark), w)
    table = publish_gold(spark, w)
    before = sorted(map(tuple, table.collect()))
    view = spark.table(w.qualified(GOLD_VIEW))
    assert sorted(map(tuple, view.collect())) == before
    silver_refresh_from(spark, golden_raw(spark, trips=TRIPS[1:]), w)
    assert sorted(map(tuple, w.table("gold_pagamentos_por_orgao").collect())) == before
    assert sorted(map(tuple, spark.table(w.qualified(GOLD_VIEW)).collect())) != before


def test_quarantine_keeps_good_rows_and_explains_bad_ones(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir, "golden_quarantine")
    trips = TRIPS + [dict(TRIPS[0], id_viagem="001 ")]          # collides with 001
    legs = LEGS + [dict(LEGS[2])]                               # repeats (002, 1)
    q = quarantine_load(spark, golden_raw(spark, trips=trips, legs=legs), w).collect()
    rules = sorted((r["table_name"], r["rule"], r["id_viagem"]) for r in q)
    assert ("raw_viagem", "primary_key", "001") in rules and ("raw_viagem", "primary_key", "001 ") in rules
    assert ("raw_trecho", "unique_sequence", "002") in rules
    assert ("raw_pagamento", "parent_quarantined", "001") in rules
    assert sorted(r["id_viagem"] for r in w.table("silver_viagem").collect()) == ["002", "003", "004", "005"]
    assert all(r["raw_row"].count(";") >= 9 for r in q)


def test_archive_load_then_merge_resumes(spark, sf001, scratch_dir):
    w = Warehouse(spark, scratch_dir, "archives_case")
    archives = read_archives(spark, sf001)
    loaded = {r["table_name"]: r["rows_loaded"] for r in archive_to_raw_load_into(spark, archives, w).collect()}
    again = {r["table_name"]: r["rows_loaded"] for r in archive_to_raw_load_into(spark, archives, w).collect()}
    assert loaded == again and w.table("raw_viagem").count() == loaded["raw_viagem"]
    paths = sorted({r[0] for r in archives.select("archive_path").collect()})
    step = archive_trip_upsert_into(spark, archives.where(F.col("archive_path") == paths[0]), w).count()
    merged = archive_trip_upsert_into(spark, archives, w)
    fresh = archive_trip_upsert_into(spark, archives, Warehouse(spark, scratch_dir + "/b", "archives_case_b"))
    assert 0 < step <= merged.count()
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, fresh.collect()))


def test_streaming_ingest_restarts_and_equals_the_batch_load(spark, sf001, scratch_dir):
    """Archives arrive in two folders of files; the second brings a copy of an earlier path."""
    archives = read_archives(spark, sf001)
    first = archives.agg(F.min("archive_id")).first()[0]
    streamed = Warehouse(spark, scratch_dir + "/stream", "stream_case")
    for part, rows in enumerate([archives.where(F.col("archive_id") == first), archives]):
        rows.write.parquet(f"{scratch_dir}/landing_archives_{part}.parquet")
        ingest_available(spark, scratch_dir, streamed, f"{scratch_dir}/checkpoint")
    ingest_available(spark, scratch_dir, streamed, f"{scratch_dir}/checkpoint")
    batch = Warehouse(spark, scratch_dir + "/batch", "batch_case")
    archive_to_raw_load_into(spark, archives, batch)
    for table in RAW_TABLES:
        assert sorted(map(tuple, streamed.table(table).collect())) == sorted(map(tuple, batch.table(table).collect()))


def test_totals_are_right_after_every_batch(spark, sf001, scratch_dir):
    """Archives arrive one file at a time, with a stop after each and one batch that is run twice."""
    from gastoflow.plans.questions import gold_payments_by_agency_of
    from gastoflow.plans.silver import Feed
    from gastoflow.streaming.ingest import archive_stream, raw_rows
    from gastoflow.streaming.totals import add_batch, agency_totals, start_agency_totals
    archives, folder = read_archives(spark, sf001), f"{scratch_dir}/totals"
    assert agency_totals(spark, folder).count() == 0
    for number, archive in enumerate(sorted(r[0] for r in archives.select("archive_id").collect())):
        archives.where(F.col("archive_id") == archive).write.parquet(f"{scratch_dir}/landing_archives_{number}.parquet")
        start_agency_totals(archive_stream(spark, scratch_dir), folder, f"{scratch_dir}/checkpoint").awaitTermination()
        seen = archives.where(F.col("archive_id") <= archive).dropDuplicates(["archive_path"])
        feed = Feed(RawTables(raw_rows(seen, "raw_viagem"), raw_rows(seen, "raw_pagamento"), None, None))
        want = sorted(map(tuple, gold_payments_by_agency_of(feed.trips, feed.payments).collect()))
        assert want and sorted(map(tuple, agency_totals(spark, folder).collect())) == want
    add_batch(archives, 0, folder)
    assert sorted(map(tuple, agency_totals(spark, folder).collect())) == want


def test_a_failed_publication_changes_no_table(spark, scratch_dir, monkeypatch):
    w = Warehouse(spark, scratch_dir, "publish_case")
    old, new = ({t: w.write_version(spark.range(n), t, f"run{n}") for t in ("one", "two")} for n in (1, 2))
    w.publish(old)
    with monkeypatch.context() as broken:
        broken.setattr(Warehouse, "published", lambda self: (_ for _ in ()).throw(OSError("storage is away")))
        with pytest.raises(OSError):
            w.publish(new)
    assert [w.table(t).count() for t in old] == [1, 1]


def test_a_new_catalog_finds_the_newest_publication(spark, scratch_dir):
    w = Warehouse(spark, scratch_dir, "catalog_before")
    for n in (1, 2):
        w.publish({t: w.write_version(spark.range(n), t, f"run{n}") for t in ("one", "two")})
    again = Warehouse(spark, scratch_dir, "catalog_after")
    assert [again.table(t).count() for t in ("one", "two")] == [2, 2]


def test_raw_rows_are_silver_rows_plus_dropped_rows(spark, sf001):
    from gastoflow.plans.audit import silver_dropped_rows_of
    from gastoflow.plans.silver import Feed
    feed = Feed(read_raw(spark, sf001))
    dropped = {}
    for r in silver_dropped_rows_of(feed).collect():
        dropped[r["table_name"]] = dropped.get(r["table_name"], 0) + r["rows"]
    for raw_name, df in feed.raw.by_name().items():
        silver = {"raw_viagem": feed.trips, "raw_pagamento": feed.payments,
                  "raw_passagem": feed.tickets, "raw_trecho": feed.legs}[raw_name]
        assert df.count() == silver.count() + dropped.get(raw_name, 0)


@pytest.mark.parametrize("case", ["negative payment", "21-character id", "impossible date",
                                  "negative sequence", "second trip '001 '"])
def test_refresh_rejects_each_kind_of_breach(spark, scratch_dir, case):
    change = BREAKING_CHANGES[case]
    raw = RawTables(raw_frame(spark, "raw_viagem", change.get("trips", TRIPS)),
                    raw_frame(spark, "raw_pagamento", change.get("payments", PAYMENTS)),
                    raw_frame(spark, "raw_passagem", change.get("tickets", TICKETS)),
                    raw_frame(spark, "raw_trecho", change.get("legs", LEGS)))
    w = Warehouse(spark, scratch_dir, "breach_" + str(abs(hash(case)) % 10_000))
    with pytest.raises(ValidationError):
        silver_refresh_from(spark, raw, w)
    assert not any(w.exists(t) for t in SILVER_TABLES)


def test_silver_builds_on_rows_that_break_rules(spark):
    import os
    from gastoflow.plans import silver
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert silver.silver_payments(spark, odd).count() > 0
    for job in (silver.silver_trips, silver.silver_legs):
        with pytest.raises(ValidationError):
            job(spark, odd)


def test_streamed_totals_and_leg_rows_agree_with_the_batch_load(spark, sf001, scratch_dir):
    from gastoflow.plans.archive_jobs import archive_leg_rows
    from gastoflow.plans.questions import gold_payments_by_agency_of
    from gastoflow.plans.silver import Feed
    from gastoflow.streaming.totals import streaming_agency_payment_totals
    w = Warehouse(spark, scratch_dir, "stream_totals_case")
    archive_to_raw_load_into(spark, read_archives(spark, sf001), w)
    raw = RawTables(*[w.table(t) for t in ("raw_viagem", "raw_pagamento", "raw_passagem", "raw_trecho")])
    feed = Feed(raw)
    batch_gold = sorted(map(tuple, gold_payments_by_agency_of(feed.trips, feed.payments).collect()))
    streamed = sorted(map(tuple, streaming_agency_payment_totals(spark, sf001).collect()))
    assert streamed == batch_gold
    legs = sorted(map(tuple, archive_leg_rows(spark, sf001).drop("archive_path").collect()))
    assert legs == sorted(map(tuple, raw.trecho.collect()))
