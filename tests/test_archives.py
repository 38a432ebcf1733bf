"""ZIP archive decoding: the CSV dialect, padding and failures, on archives built here.

All archive contents below are made up for the test.
"""

from __future__ import annotations

import io
import zipfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from gastoflow.plans.archive_jobs import archive_delivery_log_of, latest_versions, trips_of_batches
from gastoflow.schemas import RAW_TABLES, member_name, raw_column_names
from gastoflow.sources.archives import archive_records, fields_to_columns, first_copies


def csv_member(rows: list[list[str]], header: list[str]) -> bytes:
    def line(fields):
        return ";".join('"' + f.replace('"', '""') + '"' for f in fields)
    text = "\r\n".join([line(header)] + [line(r) if r is not None else "" for r in rows]) + "\r\n"
    return text.encode("latin-1")


def make_zip(members: dict[str, bytes]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, data in members.items():
            zf.writestr(name, data)
    return buf.getvalue()


def full_archive(overrides: dict[str, list] | None = None) -> bytes:
    members = {}
    for table in RAW_TABLES:
        cols = raw_column_names(table)
        rows = (overrides or {}).get(table, [["1" for _ in cols]])
        members[member_name(table)] = csv_member(rows, [f"h{i}" for i in range(len(cols))])
    return make_zip(members)


def landing(spark, rows):
    return spark.createDataFrame(rows, "archive_id bigint, archive_path string, received_at timestamp, content binary")


def test_dialect_edge_cases(spark):
    cols = raw_column_names("raw_trecho")
    rows = [
        ["São; \"x\""] + ["a"] * 13,                         # quoted separator and escaped quotes
        ["line1\r\nline2"] + ["b"] * 13,                      # quoted line break
        None,                                                # blank line
        ["", "NA", " p ", "c:\\"] + ["d"] * 10,                # empty, NA, spaces, backslash
        ["short"] + ["e"] * 11,                              # two trailing fields missing
    ]
    content = full_archive({"raw_trecho": rows})
    df = landing(spark, [(1, "landing/2025/01/a.zip", datetime(2025, 2, 1), content)])
    out = fields_to_columns(archive_records(df, ["raw_trecho"]), "raw_trecho").collect()
    got = [tuple(r) for r in out]
    assert len(got) == 4
    assert got[0][0] == 'São; "x"'
    assert got[1][0] == "line1\nline2"
    assert got[2][:4] == ("", "NA", " p ", "c:\\")
    assert got[3][0] == "short" and got[3][12:] == ("", "")
    assert len(got[0]) == len(cols)


def test_long_record_fails(spark):
    cols = raw_column_names("raw_trecho")
    content = full_archive({"raw_trecho": [["x"] * (len(cols) + 1)]})
    df = landing(spark, [(1, "landing/2025/01/a.zip", datetime(2025, 2, 1), content)])
    with pytest.raises(Exception, match="fields"):
        archive_records(df, ["raw_trecho"]).collect()


def test_missing_member_fails(spark):
    content = make_zip({member_name("raw_viagem"): csv_member([], ["h"])})
    df = landing(spark, [(1, "landing/2025/01/a.zip", datetime(2025, 2, 1), content)])
    with pytest.raises(Exception, match="missing"):
        archive_records(df, ["raw_trecho"]).collect()


def test_each_path_counts_once(spark):
    content = full_archive()
    df = landing(spark, [(1, "landing/2025/01/a.zip", datetime(2025, 2, 1), content),
                         (2, "landing/2025/01/a.zip", datetime(2025, 3, 1), content),
                         (3, "landing/2025/02/b.zip", datetime(2025, 3, 5), content)])
    firsts = first_copies(df).select("archive_id").collect()
    assert sorted(r[0] for r in firsts) == [1, 3]
    log = {r["archive_path"]: r for r in archive_delivery_log_of(df).collect()}
    assert log["landing/2025/01/a.zip"]["deliveries"] == 2
    assert log["landing/2025/01/a.zip"]["days_after_month"] == 0
    assert str(log["landing/2025/02/b.zip"]["batch_month"]) == "2025-02-01"


def trip_row(id_, agency, total):
    cols = raw_column_names("raw_viagem")
    values = {c: "" for c in cols}
    values.update(id_viagem=id_, nome_orgao_superior=agency, valor_diarias=total,
                  data_inicio="01/01/2025", data_fim="02/01/2025")
    return [values[c] for c in cols]


def test_latest_batch_wins_however_batches_are_grouped(spark):
    a = full_archive({"raw_viagem": [trip_row("1", "Org", "1,00"), trip_row("2", "Org", "2,00")]})
    b = full_archive({"raw_viagem": [trip_row("1 ", "Org", "10,00"), trip_row("3", "Org", "3,00")]})
    df = landing(spark, [(1, "landing/2025/01/a.zip", datetime(2025, 2, 1), a),
                         (2, "landing/2025/02/b.zip", datetime(2025, 3, 1), b)])
    together = latest_versions(trips_of_batches(df))
    first = latest_versions(trips_of_batches(df.where("archive_id = 1")))
    stepwise = latest_versions(first.unionByName(trips_of_batches(df.where("archive_id = 2"))))
    again = latest_versions(stepwise.unionByName(trips_of_batches(df.where("archive_id = 1"))))

    def view(x):
        return sorted((r["id_viagem"].rstrip(), str(r["valor_total"]), r["archive_path"])
                      for r in x.collect())

    assert view(together) == view(stepwise) == view(again)
    assert ("1", "10.00", "landing/2025/02/b.zip") in view(together)
    assert len(view(together)) == 3


def test_width_violation_fails_the_load_and_publishes_nothing(spark, scratch_dir):
    from gastoflow.plans.archive_jobs import LoadError, archive_to_raw_load_into
    from gastoflow.plans.layers import Warehouse
    content = full_archive({"raw_viagem": [trip_row("1" * 21, "Org", "1,00")]})
    df = landing(spark, [(1, "landing/2025/01/a.zip", datetime(2025, 2, 1), content)])
    w = Warehouse(spark, scratch_dir, "width_case")
    with pytest.raises(LoadError):
        archive_to_raw_load_into(spark, df, w)
    assert not w.exists("raw_viagem")
    ok = full_archive({"raw_viagem": [trip_row("1" * 20 + "   ", "Org", "1,00")]})
    loaded = archive_to_raw_load_into(spark, landing(spark, [(2, "landing/2025/01/b.zip",
                                                                  datetime(2025, 2, 1), ok)]), w)
    assert {r["table_name"]: r["rows_loaded"] for r in loaded.collect()}["raw_viagem"] == 1


def test_years_load_in_any_order(spark, sf0001, scratch_dir):
    from gastoflow.plans.archive_jobs import yearly_archive_load_into
    from gastoflow.plans.layers import Warehouse
    history = spark.read.parquet(f"{sf0001}/landing_history.parquet")
    whole, single = Warehouse(spark, scratch_dir + "/a", "years_whole"), Warehouse(spark, scratch_dir + "/b", "years_single")
    counts = {tuple(r)[:2]: r["rows_loaded"] for r in yearly_archive_load_into(spark, history, whole).collect()}
    for year in (2025, 2023, 2024, 2023):
        part = yearly_archive_load_into(spark, history, single, [year]).collect()
        assert {tuple(r)[:2]: r["rows_loaded"] for r in part} == {k: n for k, n in counts.items() if k[0] == year}
    assert len(counts) == 12
    for table in RAW_TABLES:
        assert sorted(map(tuple, single.table(table).collect())) == sorted(map(tuple, whole.table(table).collect()))


def test_the_newest_delivery_counts(spark, scratch_dir):
    from gastoflow.plans.archive_jobs import yearly_archive_load_into
    from gastoflow.plans.layers import Warehouse
    old, new = (full_archive({"raw_viagem": [trip_row(i, "Org", "1,00")]}) for i in ("1", "2"))
    df = landing(spark, [(9, "landing/2025/01/a.zip", datetime(2025, 2, 1), old),
                         (3, "landing/2025/01/a.zip", datetime(2025, 3, 1), new)])
    w = Warehouse(spark, scratch_dir, "newest_case")
    yearly_archive_load_into(spark, df, w)
    assert [(r["id_viagem"], r["ano"]) for r in w.table("raw_viagem").collect()] == [("2", 2025)]
