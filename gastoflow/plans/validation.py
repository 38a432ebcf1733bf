"""Integrity rules of the Silver layer, as jobs that return violating rows.

Parquet tables accept duplicate keys, negative amounts and over-long text, so
each declared constraint is checked by a job instead:

=============== ========================================================
rule            meaning
=============== ========================================================
primary_key     kept trip ids are unique (collation-blind)
unique_sequence kept legs do not repeat a (trip, sequence) pair
foreign_key     every kept child row has a kept trip
non_negative    guarded amounts are >= 0 (NULL passes)
not_null        trip id, agency name and payment type are present
max_length      raw text fits its declared width (trailing spaces aside)
convertible     non-blank amounts, dates and sequences parse
=============== ========================================================

Row-local rules are evaluated together in one aggregation per table; only the
key rules group and only the reference rule joins.  Detail jobs pre-filter rows
with one combined predicate before exploding per-column findings, so clean rows
are never multiplied.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gastoflow.functions.parse import (
    amount_from_text,
    amount_text,
    date_from_text,
    unsigned_from_text,
)
from gastoflow.functions.text import ci, clean_text, strip_spaces
from gastoflow.operators.collation import ci_count, ci_group
from gastoflow.plans.silver import Feed, usable_rows, with_parent
from gastoflow.schemas import (
    AMOUNT_COLUMNS,
    DATE_COLUMNS,
    NON_NEGATIVE_COLUMNS,
    RAW_TABLES,
    SILVER_OF_RAW,
    UNSIGNED_COLUMNS,
    raw_widths,
)

RULES_BY_TABLE: dict[str, list[str]] = {
    "silver_viagem": ["primary_key", "non_negative", "not_null", "max_length", "convertible"],
    "silver_pagamento": ["foreign_key", "non_negative", "not_null", "max_length", "convertible"],
    "silver_passagem": ["foreign_key", "non_negative", "not_null", "max_length", "convertible"],
    "silver_trecho": ["unique_sequence", "foreign_key", "non_negative", "not_null", "max_length",
                      "convertible"],
}

# The key rule of a table, and the columns that make up the key with the trip id.
KEY_RULES: dict[str, tuple[str, list[str]]] = {
    "silver_viagem": ("primary_key", []), "silver_trecho": ("unique_sequence", ["sequencia_trecho"])}

# Silver columns that must not be NULL.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "silver_viagem": ["id_viagem", "nome_orgao_superior"],
    "silver_pagamento": ["id_viagem", "tipo_pagamento"],
    "silver_passagem": ["id_viagem"],
    "silver_trecho": ["id_viagem"],
}


class ValidationError(RuntimeError):
    """A Silver build broke at least one integrity rule."""


def _explode_findings(df: DataFrame, findings: list[Column], row_filter: Column,
                      keep: Iterable[str]) -> DataFrame:
    """Rows passing ``row_filter`` expanded to one row per non-NULL finding struct."""
    arr = F.filter(F.array(*findings), lambda s: s.isNotNull())
    return (df.where(row_filter)
              .select(*keep, F.explode(arr).alias("f"))
              .select(*keep, "f.*"))


# -- key rules ---------------------------------------------------------------

def trip_key_violations_of(feed: Feed) -> DataFrame:
    grouped = ci_group(feed.kept_trips, ["id_viagem"], [ci_count("rows")])
    return grouped.where(F.col("rows") > 1)


def leg_sequence_violations_of(feed: Feed) -> DataFrame:
    legs = feed.legs.where(F.col("sequencia_trecho").isNotNull())
    grouped = ci_group(legs, ["id_viagem"], [ci_count("rows")], exact_keys=["sequencia_trecho"],
                       show="group")
    return grouped.where(F.col("rows") > 1).select("id_viagem", "sequencia_trecho", "rows")


def orphan_count(child: DataFrame, trips: DataFrame) -> DataFrame:
    """Rows of ``child`` without a trip (one row: ``n``); each id is looked up once, however often it occurs."""
    ids = child.groupBy("id_viagem").agg(F.count(F.lit(1)).alias("rows"))
    return with_parent(ids, trips, "left_anti").agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n"))


# -- row-local rules ---------------------------------------------------------

def parsed_view(df: DataFrame, raw_table: str) -> DataFrame:
    """Raw rows plus, for every typed column, its cleaned text (``__t_``), parsed
    value (``__v_``), and for every column its length without trailing spaces
    (``__len_``).  Each is computed once per row in a projection, and the rule
    predicates below only compare these columns, which keeps both the generated
    code and the query plan small."""
    texts = ([amount_text(c).alias(f"__t_{c}") for c in AMOUNT_COLUMNS[raw_table]]
             + [clean_text(c).alias(f"__t_{c}") for c in DATE_COLUMNS[raw_table]]
             + [clean_text(c).alias(f"__t_{c}") for c in UNSIGNED_COLUMNS[raw_table]]
             + [F.length(F.rtrim(F.col(c))).alias(f"__len_{c}") for c in raw_widths(raw_table)])
    values = ([amount_from_text(F.col(f"__t_{c}")).alias(f"__v_{c}") for c in AMOUNT_COLUMNS[raw_table]]
              + [date_from_text(F.col(f"__t_{c}")).alias(f"__v_{c}") for c in DATE_COLUMNS[raw_table]]
              + [unsigned_from_text(F.col(f"__t_{c}")).alias(f"__v_{c}")
                 for c in UNSIGNED_COLUMNS[raw_table]])
    return df.select("*", *texts).select("*", *values)


def negative_findings(raw_table: str) -> list[Column]:
    """Per guarded amount: (column_name, value) when negative; needs ``parsed_view`` columns."""
    out = []
    for c in NON_NEGATIVE_COLUMNS[raw_table]:
        value = F.col(f"__v_{c}")
        out.append(F.when(value < 0, F.struct(F.lit(c).alias("column_name"), value.alias("value"))))
    return out


def _or_all(conds: list[Column]) -> Column:
    out = conds[0] if conds else F.lit(False)
    for c in conds[1:]:
        out = out | c
    return out


def negative_any(raw_table: str) -> Column:
    """True when a guarded amount is negative (plain predicate over ``parsed_view`` columns)."""
    return _or_all([F.col(f"__v_{c}") < 0 for c in NON_NEGATIVE_COLUMNS[raw_table]])


def too_long_any(raw_table: str) -> Column:
    """True when some column is longer than its width."""
    return _or_all([F.col(f"__len_{c}") > w for c, w in raw_widths(raw_table).items()])


def unconvertible_any(raw_table: str) -> Column:
    """True when some non-blank typed value does not parse."""
    typed = AMOUNT_COLUMNS[raw_table] + DATE_COLUMNS[raw_table] + UNSIGNED_COLUMNS[raw_table]
    return _or_all([F.col(f"__t_{c}").isNotNull() & F.col(f"__v_{c}").isNull() for c in typed])


def negative_amount_violations_of(feed: Feed) -> DataFrame:
    parts = []
    for raw_table in RAW_TABLES:
        findings = negative_findings(raw_table)
        part = _explode_findings(parsed_view(feed.kept(raw_table), raw_table), findings,
                                 negative_any(raw_table), ["id_viagem"])
        parts.append(part.select(F.lit(SILVER_OF_RAW[raw_table]).alias("table_name"),
                                 "column_name", "id_viagem",
                                 F.col("value").cast("decimal(10,2)").alias("value")))
    return _union(parts)


def width_findings(raw_table: str) -> list[Column]:
    """Per column: (column_name, length) when too long; needs ``parsed_view`` columns."""
    out = []
    for c, width in raw_widths(raw_table).items():
        length = F.col(f"__len_{c}")
        out.append(F.when(length > width, F.struct(F.lit(c).alias("column_name"),
                                                    length.cast("int").alias("length"))))
    return out


def width_violations_in(df: DataFrame, raw_table: str) -> DataFrame:
    findings = width_findings(raw_table)
    part = _explode_findings(parsed_view(df, raw_table), findings, too_long_any(raw_table), ["id_viagem"])
    return part.select(F.lit(raw_table).alias("table_name"), "column_name", "id_viagem", "length")


def raw_width_violations_of(feed: Feed) -> DataFrame:
    return _union([width_violations_in(df, t) for t, df in feed.raw.by_name().items()])


def convertible_findings(raw_table: str) -> list[Column]:
    """Per typed column: (column_name, raw_value) when non-blank and not parsable;
    needs ``parsed_view`` columns."""
    out = []
    typed = AMOUNT_COLUMNS[raw_table] + DATE_COLUMNS[raw_table] + UNSIGNED_COLUMNS[raw_table]
    for c in typed:
        bad = F.col(f"__t_{c}").isNotNull() & F.col(f"__v_{c}").isNull()
        out.append(F.when(bad, F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))))
    return out


def unconvertible_violations_in(df: DataFrame, raw_table: str) -> DataFrame:
    findings = convertible_findings(raw_table)
    part = _explode_findings(parsed_view(df, raw_table), findings, unconvertible_any(raw_table),
                             ["id_viagem"])
    return part.select(F.lit(raw_table).alias("table_name"), "column_name", "id_viagem", "raw_value")


def unconvertible_value_violations_of(feed: Feed) -> DataFrame:
    return _union([unconvertible_violations_in(feed.kept(t), t) for t in RAW_TABLES])


def required_field_violations_of(feed: Feed) -> DataFrame:
    parts = []
    for table, columns in REQUIRED_COLUMNS.items():
        counts = feed.silver(table).agg(
            *[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in columns
        ])).alias("s")).select("s.*")
        parts.append(stacked.select(F.lit(table).alias("table_name"), "column_name", "rows"))
    return _union(parts).where(F.col("rows") > 0)


# -- report and gate ---------------------------------------------------------

def _required_missing(raw_table: str) -> Column:
    """True when a kept raw row would give a NULL in a required Silver column."""
    missing = [F.col("id_viagem").isNull()]
    if raw_table == "raw_viagem":
        missing.append(clean_text("nome_orgao_superior").isNull())
    if raw_table == "raw_pagamento":
        missing.append(strip_spaces("tipo_pagamento").isNull())
    return _or_all(missing)


def row_breaches(raw_table: str) -> dict[str, Column]:
    """For each row-level rule, whether a kept raw row breaks it; needs ``parsed_view`` columns."""
    return {"non_negative": negative_any(raw_table), "not_null": _required_missing(raw_table),
            "max_length": too_long_any(raw_table), "convertible": unconvertible_any(raw_table)}


def rule_violations(feed: Feed, raw_table: str) -> DataFrame:
    """Offending rows per rule of one Silver table (``table_name``, ``rule``, ``violations``).

    Rows and breaches are counted per trip id and key first, so a trip that owns
    many rows is one, and only these counts meet the kept trips, in a single join
    for all rules.  That join leaves no row without a trip: ``foreign_key`` is 0
    here, and stored tables are checked by ``key_rule_violations``.
    """
    table = SILVER_OF_RAW[raw_table]
    key_rule, key_columns = KEY_RULES.get(table, (None, []))
    keys = [f"__v_{c}" for c in key_columns]
    breaches = row_breaches(raw_table)
    counts = parsed_view(usable_rows(feed.raw.by_name()[raw_table], raw_table), raw_table) \
        .groupBy("id_viagem", *keys).agg(F.count(F.lit(1)).alias("rows"),
                                         *[F.count_if(breach).alias(rule) for rule, breach in breaches.items()])
    if table != "silver_viagem":
        counts = with_parent(counts, feed.kept_trips)
    if key_rule:
        summed = counts.groupBy(ci("id_viagem").alias("id"), *keys) \
            .agg(*[F.sum(c).alias(c) for c in ("rows", *breaches)])
        repeated = (F.col("rows") > 1) & ~_or_all([F.col(k).isNull() for k in keys])
        counts = summed.withColumn(key_rule, F.when(repeated, F.col("rows")).otherwise(0))
    found = {rule: F.lit(0) if rule == "foreign_key" else F.coalesce(F.sum(rule), F.lit(0)) for rule in RULES_BY_TABLE[table]}
    totals = counts.agg(*[n.cast("bigint").alias(rule) for rule, n in found.items()])
    return totals.select(F.inline(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations"))
        for rule in found])))


def validation_report_of(feed: Feed) -> DataFrame:
    report = _union([rule_violations(feed, raw_table) for raw_table in SILVER_OF_RAW])
    return report.withColumn("passed", F.col("violations") == 0)


def row_rule_observed(kept: DataFrame, raw_table: str, observation) -> DataFrame:
    """``kept`` raw rows with the row-level rule counts attached as an observation.

    The counts (``non_negative``, ``not_null``, ``max_length``, ``convertible``)
    are gathered by whatever action next consumes the frame, such as its write.
    """
    return parsed_view(kept, raw_table).observe(
        observation,
        *[F.count_if(breach).alias(rule) for rule, breach in row_breaches(raw_table).items()],
    ).select(*kept.columns)


def repeated_keys(rows: DataFrame, table: str, within: tuple[str, ...] = ()) -> DataFrame:
    """The keys that Silver ``rows`` repeat (with equal values of ``within``), and how often."""
    others = KEY_RULES[table][1]
    keyed = rows.select(*within, "id_viagem", *others).dropna(subset=["id_viagem", *others])
    return ci_group(keyed, ["id_viagem"], [ci_count("rows")], exact_keys=[*within, *others], show="group") \
        .where(F.col("rows") > 1)


def key_rule_violations(silver: dict[str, DataFrame]) -> list[tuple[str, str, int]]:
    """(table, rule, violations) for the key and reference rules over built Silver tables, trips among them."""
    trips = silver["silver_viagem"].select("id_viagem")
    parts = [repeated_keys(silver[table], table).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("n"))
             .select(F.lit(table).alias("t"), F.lit(rule).alias("r"), "n") for table, (rule, _) in KEY_RULES.items() if table in silver]
    for table in ("silver_pagamento", "silver_passagem", "silver_trecho"):
        if table in silver:
            parts.append(orphan_count(silver[table], trips).select(
                F.lit(table).alias("t"), F.lit("foreign_key").alias("r"), "n"))
    return [(r["t"], r["r"], int(r["n"])) for r in _union(parts).collect()]


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- jobs over a source folder ------------------------------------------------

def trip_key_violations(spark: SparkSession, source: str) -> DataFrame:
    """Trip ids repeated among kept trips (would break the trip primary key)."""
    return trip_key_violations_of(Feed.read(spark, source)).select("id_viagem", "rows")


def leg_sequence_violations(spark: SparkSession, source: str) -> DataFrame:
    """(trip, sequence) pairs repeated among kept legs."""
    return leg_sequence_violations_of(Feed.read(spark, source))


def negative_amount_violations(spark: SparkSession, source: str) -> DataFrame:
    """Guarded amounts below zero in kept rows."""
    return negative_amount_violations_of(Feed.read(spark, source))


def required_field_violations(spark: SparkSession, source: str) -> DataFrame:
    """NULLs in required Silver columns (guards the Silver filters)."""
    return required_field_violations_of(Feed.read(spark, source))


def raw_width_violations(spark: SparkSession, source: str) -> DataFrame:
    """Raw values longer than their declared width, over every raw row."""
    return raw_width_violations_of(Feed.read(spark, source))


def unconvertible_value_violations(spark: SparkSession, source: str) -> DataFrame:
    """Non-blank raw values of kept rows that do not parse to their Silver type."""
    return unconvertible_value_violations_of(Feed.read(spark, source))


def silver_validation_report(spark: SparkSession, source: str) -> DataFrame:
    """Pass/fail of all 21 (table, rule) pairs of the Silver gate."""
    return validation_report_of(Feed.read(spark, source))


def orphan_child_rows(spark: SparkSession, source: str) -> DataFrame:
    """Child rows whose trip is not in Silver, per child table and id as read."""
    feed = Feed.read(spark, source)
    parts = []
    for table, df in (("raw_pagamento", feed.raw.pagamento), ("raw_passagem", feed.raw.passagem),
                      ("raw_trecho", feed.raw.trecho)):
        orphans = with_parent(df, feed.kept_trips, "left_anti")
        parts.append(orphans.groupBy("id_viagem").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(table).alias("table_name"), "id_viagem", "rows"))
    return _union(parts)
