"""Silver load that never aborts: rule-breaking raw rows go to a quarantine table.

Each kept raw row gets the list of integrity rules it breaks (row-local rules
are expressions; key collisions come from joining the violating keys back).
Trips with any broken rule are quarantined; a child row whose only matching
trips were quarantined follows them with rule ``parent_quarantined``.  Passing
rows are typed and published as Silver together with the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.functions.text import ci, clean_text, strip_spaces
from gastoflow.plans.layers import Warehouse
from gastoflow.plans.silver import (
    conform,
    kept_trip_rows,
    type_legs,
    type_payments,
    type_tickets,
    type_trips,
    usable_rows,
    with_parent_flag,
)
from gastoflow.plans.validation import negative_any, parsed_view, too_long_any, unconvertible_any
from gastoflow.functions.parse import parse_unsigned
from gastoflow.operators.collation import ci_count, ci_group
from gastoflow.operators.materialize import materialize
from gastoflow.schemas import raw_column_names
from gastoflow.session import new_run_id
from gastoflow.sources.raw import RawTables

QUARANTINE_TABLE = "silver_quarantena"


def _row_rules(table: str) -> list[Column]:
    rules = [
        F.when(negative_any(table), F.lit("non_negative")),
        F.when(too_long_any(table), F.lit("max_length")),
        F.when(unconvertible_any(table), F.lit("convertible")),
    ]
    missing = F.col("id_viagem").isNull()
    if table == "raw_viagem":
        missing = missing | clean_text("nome_orgao_superior").isNull()
    if table == "raw_pagamento":
        missing = missing | strip_spaces("tipo_pagamento").isNull()
    rules.append(F.when(missing, F.lit("not_null")))
    return rules


def _with_rules(df: DataFrame, table: str, extra: list[Column] = ()) -> DataFrame:
    arr = F.filter(F.array(*_row_rules(table), *extra), lambda r: r.isNotNull())
    parsed = parsed_view(df, table)
    helper = [c for c in parsed.columns if c not in df.columns]
    return parsed.withColumn("__rules", arr).drop(*helper)


def _raw_row(table: str) -> Column:
    return F.concat_ws(";", *[F.coalesce(F.col(c), F.lit("")) for c in raw_column_names(table)])


def _quarantine_rows(df: DataFrame, table: str) -> DataFrame:
    return df.where(F.size("__rules") > 0).select(
        F.lit(table).alias("table_name"), F.explode("__rules").alias("rule"), "id_viagem",
        _raw_row(table).alias("raw_row"))


def quarantine_load(spark: SparkSession, raw: RawTables, warehouse: Warehouse) -> DataFrame:
    kept_trips = kept_trip_rows(raw.viagem)
    colliding = ci_group(kept_trips, ["id_viagem"], [ci_count("n")], show="group") \
        .where(F.col("n") > 1).select(F.col("id_viagem").alias("__dup_id"))
    trips = kept_trips.join(colliding, ci(kept_trips["id_viagem"]) == ci(colliding["__dup_id"]), "left")
    trips = _with_rules(trips, "raw_viagem",
                        [F.when(F.col("__dup_id").isNotNull(), F.lit("primary_key"))]).drop("__dup_id")
    trips = materialize(trips)
    good_trips = trips.where(F.size("__rules") == 0).drop("__rules")
    quarantined = [_quarantine_rows(trips, "raw_viagem")]

    # one row per trip id: is one of its trips good?
    parents = trips.groupBy(ci("id_viagem").alias("key")).agg(F.bool_or(F.size("__rules") == 0).alias("__good"))

    def children(table: str, rows: DataFrame, extra: list[Column] = ()) -> DataFrame:
        flagged = with_parent_flag(usable_rows(rows, table), parents, "__good").where(F.col("__good").isNotNull())
        return _with_rules(flagged, table, [*extra, F.when(~F.col("__good"), F.lit("parent_quarantined"))]).drop("__good")

    payments, tickets = children("raw_pagamento", raw.pagamento), children("raw_passagem", raw.passagem)
    # a trip's legs are kept or dropped together, so repeated sequences are found before the trip is looked up
    numbered = raw.trecho.withColumn("__seq", parse_unsigned("sequencia_trecho"))
    repeated = ci_group(numbered.where(F.col("__seq").isNotNull()), ["id_viagem"], [ci_count("n")], exact_keys=["__seq"],
                        show="group").where(F.col("n") > 1).select(F.col("id_viagem").alias("__dup_id"), F.col("__seq").alias("__dup_seq"))
    numbered = numbered.join(repeated, (ci(numbered["id_viagem"]) == ci(repeated["__dup_id"]))
                             & (numbered["__seq"] == repeated["__dup_seq"]), "left")
    legs = children("raw_trecho", numbered, [F.when(F.col("__dup_id").isNotNull(), F.lit("unique_sequence"))]) \
        .drop("__dup_id", "__dup_seq", "__seq")

    payments, tickets, legs = (materialize(x) for x in (payments, tickets, legs))
    quarantined += [_quarantine_rows(payments, "raw_pagamento"), _quarantine_rows(tickets, "raw_passagem"),
                    _quarantine_rows(legs, "raw_trecho")]
    passing = {
        "silver_viagem": conform(type_trips(good_trips), "silver_viagem"),
        "silver_pagamento": conform(type_payments(payments.where(F.size("__rules") == 0)),
                                    "silver_pagamento"),
        "silver_passagem": conform(type_tickets(tickets.where(F.size("__rules") == 0)),
                                   "silver_passagem"),
        "silver_trecho": conform(type_legs(legs.where(F.size("__rules") == 0)), "silver_trecho"),
    }
    quarantine = quarantined[0]
    for qd in quarantined[1:]:
        quarantine = quarantine.unionByName(qd)
    run_id = new_run_id()
    paths = {t: warehouse.write_version(df, t, run_id) for t, df in passing.items()}
    paths[QUARANTINE_TABLE] = warehouse.write_version(quarantine, QUARANTINE_TABLE, run_id)
    warehouse.publish(paths)
    return warehouse.table(QUARANTINE_TABLE)
