"""Raw -> Silver: clean, type and filter the four travel tables.

Rules, shared by every job that reads Silver rows:

* trips keep rows whose ``id_viagem`` and ``nome_orgao_superior`` are non-blank
  (blank = empty after stripping U+0020 at both ends);
* ``id_viagem`` is stored exactly as read; other text loses spaces at both ends
  and blank becomes NULL;
* a child row (payment, ticket, leg) is kept when its ``id_viagem`` equals a kept
  trip's id under the case-, accent- and trailing-space-blind collation (a
  leading space still counts); payments also need a non-blank type;
* amounts, dates and sequence numbers are parsed by ``gastoflow.functions``.

Kept rows carry their raw text until typing so the validation jobs can report
the exact value that failed.  The child filter is one collated semi-join per
child table; Spark's adaptive skew handling splits the partition of a trip that
owns a large share of the legs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from gastoflow.functions.parse import parse_amount, parse_date, parse_unsigned
from gastoflow.functions.text import ci, clean_text, is_blank, strip_spaces
from gastoflow.operators.materialize import materialize
from gastoflow.schemas import SILVER_OF_RAW, SILVER_SCHEMAS
from gastoflow.sources.raw import RawTables, read_raw


def kept_trip_rows(raw_viagem: DataFrame) -> DataFrame:
    """Raw trip rows the Silver build keeps (non-blank id and agency)."""
    return raw_viagem.where(~is_blank("id_viagem") & ~is_blank("nome_orgao_superior"))


def with_parent(child: DataFrame, trips: DataFrame, how: str = "left_semi", same: tuple[str, ...] = ()) -> DataFrame:
    """Child rows whose trip id matches a kept trip (``left_semi``) or none (``left_anti``).

    The two rows must also agree in the columns ``same``.
    """
    keys = trips.select(F.col("id_viagem").alias("__trip_id"), *[F.col(c).alias(f"__trip_{c}") for c in same])
    matches = ci(child["id_viagem"]) == ci(keys["__trip_id"])
    for c in same:
        matches = matches & (child[c] == keys[f"__trip_{c}"])
    return child.join(keys, matches, how)


def usable_rows(rows: DataFrame, raw_table: str) -> DataFrame:
    """Raw rows that their own values allow into Silver, whether they have a trip or not."""
    if raw_table == "raw_viagem":
        return kept_trip_rows(rows)
    return rows.where(~is_blank("tipo_pagamento")) if raw_table == "raw_pagamento" else rows


def with_parent_flag(child: DataFrame, parents: DataFrame, flag: str) -> DataFrame:
    """All child rows with what ``parents`` says in ``flag`` about their trip (null: no such trip).

    ``parents`` has one row per trip, with its collated id as ``key``; one join
    answers every question about the trip.
    """
    return child.join(parents.select(F.col("key").alias("__key"), flag), ci(child["id_viagem"]) == F.col("__key"), "left") \
        .drop("__key")


def kept_payment_rows(raw_pagamento: DataFrame, trips: DataFrame) -> DataFrame:
    return with_parent(raw_pagamento.where(~is_blank("tipo_pagamento")), trips)


def kept_ticket_rows(raw_passagem: DataFrame, trips: DataFrame) -> DataFrame:
    return with_parent(raw_passagem, trips)


def kept_leg_rows(raw_trecho: DataFrame, trips: DataFrame) -> DataFrame:
    return with_parent(raw_trecho, trips)


def type_trips(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed trip columns plus the derived net total and duration (``carry`` columns pass through)."""
    typed = kept.select(
        *carry,
        F.col("id_viagem"),
        clean_text("num_proposta").alias("num_proposta"),
        clean_text("situacao").alias("situacao"),
        clean_text("viagem_urgente").alias("viagem_urgente"),
        clean_text("cod_orgao_superior").alias("cod_orgao_superior"),
        clean_text("nome_orgao_superior").alias("nome_orgao_superior"),
        clean_text("nome_viajante").alias("nome_viajante"),
        clean_text("cargo").alias("cargo"),
        parse_date("data_inicio").alias("data_inicio"),
        parse_date("data_fim").alias("data_fim"),
        clean_text("destinos").alias("destinos"),
        clean_text("motivo").alias("motivo"),
        parse_amount("valor_diarias").alias("valor_diarias"),
        parse_amount("valor_passagens").alias("valor_passagens"),
        parse_amount("valor_devolucao").alias("valor_devolucao"),
        parse_amount("valor_outros_gastos").alias("valor_outros_gastos"),
    )
    zero = F.lit(0)
    total = (F.coalesce("valor_diarias", zero) + F.coalesce("valor_passagens", zero)
             + F.coalesce("valor_outros_gastos", zero) - F.coalesce("valor_devolucao", zero))
    return typed.select(
        *typed.columns,
        total.cast("decimal(12,2)").alias("valor_total"),
        F.datediff("data_fim", "data_inicio").cast("int").alias("duracao_dias"),
    )


def type_payments(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return kept.select(
        *carry,
        F.monotonically_increasing_id().alias("id_pagamento"),
        F.col("id_viagem"),
        clean_text("num_proposta").alias("num_proposta"),
        clean_text("nome_orgao_pagador").alias("nome_orgao_pagador"),
        clean_text("nome_ug_pagadora").alias("nome_ug_pagadora"),
        strip_spaces("tipo_pagamento").alias("tipo_pagamento"),
        parse_amount("valor").alias("valor"),
    )


def type_tickets(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    text = ["meio_transporte", "pais_origem_ida", "uf_origem_ida", "cidade_origem_ida",
            "pais_destino_ida", "uf_destino_ida", "cidade_destino_ida"]
    return kept.select(
        *carry,
        F.monotonically_increasing_id().alias("id_passagem"),
        F.col("id_viagem"),
        *[clean_text(c).alias(c) for c in text],
        parse_amount("valor_passagem").alias("valor_passagem"),
        parse_amount("taxa_servico").alias("taxa_servico"),
        parse_date("data_emissao").alias("data_emissao"),
    )


def type_legs(kept: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    return kept.select(
        *carry,
        F.monotonically_increasing_id().alias("id_trecho"),
        F.col("id_viagem"),
        parse_unsigned("sequencia_trecho").alias("sequencia_trecho"),
        parse_date("origem_data").alias("origem_data"),
        clean_text("origem_uf").alias("origem_uf"),
        clean_text("origem_cidade").alias("origem_cidade"),
        parse_date("destino_data").alias("destino_data"),
        clean_text("destino_uf").alias("destino_uf"),
        clean_text("destino_cidade").alias("destino_cidade"),
        clean_text("meio_transporte").alias("meio_transporte"),
        parse_amount("numero_diarias").alias("numero_diarias"),
    )


TYPERS = {"silver_viagem": type_trips, "silver_pagamento": type_payments,
          "silver_passagem": type_tickets, "silver_trecho": type_legs}


def conform(df: DataFrame, table: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Select and cast to the declared Silver schema of ``table`` (``carry`` columns pass through)."""
    schema = SILVER_SCHEMAS[table]
    return df.select(*carry, *[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


class Feed:
    """Raw tables of one source and the Silver frames built from them.

    Frames are built lazily and memoised as plans (not cached data), so each
    job only plans the tables it reads.
    """

    def __init__(self, raw: RawTables):
        self.raw = raw

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> Feed:
        return cls(read_raw(spark, source))

    @cached_property
    def kept_trips(self) -> DataFrame:
        return kept_trip_rows(self.raw.viagem)

    @cached_property
    def trips(self) -> DataFrame:
        return conform(type_trips(self.kept_trips), "silver_viagem")

    @cached_property
    def kept_payments(self) -> DataFrame:
        return kept_payment_rows(self.raw.pagamento, self.kept_trips)

    @cached_property
    def payments(self) -> DataFrame:
        return conform(type_payments(self.kept_payments), "silver_pagamento")

    @cached_property
    def kept_tickets(self) -> DataFrame:
        return kept_ticket_rows(self.raw.passagem, self.kept_trips)

    @cached_property
    def tickets(self) -> DataFrame:
        return conform(type_tickets(self.kept_tickets), "silver_passagem")

    @cached_property
    def kept_legs(self) -> DataFrame:
        return kept_leg_rows(self.raw.trecho, self.kept_trips)

    @cached_property
    def legs(self) -> DataFrame:
        return conform(type_legs(self.kept_legs), "silver_trecho")

    # Typed child rows before the orphan filter.  Jobs that join children to
    # their trip anyway use these: the join itself drops orphans, so the
    # separate semi-join (a full shuffle of the child table) is skipped.
    @cached_property
    def payments_unfiltered(self) -> DataFrame:
        return conform(type_payments(self.raw.pagamento.where(~is_blank("tipo_pagamento"))),
                       "silver_pagamento")

    @cached_property
    def tickets_unfiltered(self) -> DataFrame:
        return conform(type_tickets(self.raw.passagem), "silver_passagem")

    @cached_property
    def legs_unfiltered(self) -> DataFrame:
        return conform(type_legs(self.raw.trecho), "silver_trecho")

    def kept(self, raw_table: str) -> DataFrame:
        return {
            "raw_viagem": self.kept_trips,
            "raw_pagamento": self.kept_payments,
            "raw_passagem": self.kept_tickets,
            "raw_trecho": self.kept_legs,
        }[raw_table]

    def silver(self, table: str) -> DataFrame:
        return {
            "silver_viagem": self.trips,
            "silver_pagamento": self.payments,
            "silver_passagem": self.tickets,
            "silver_trecho": self.legs,
        }[table]


def _checked(spark: SparkSession, source: str, table: str) -> DataFrame:
    """The Silver rows of ``table``; the job fails (``ValidationError``) if one breaks an integrity rule.

    The rows are built and stored once; the row-level rules are counted in that
    pass and the key rule on the stored ids.  The join that keeps children of
    kept trips leaves none without a trip.
    """
    from gastoflow.plans.validation import KEY_RULES, ValidationError, repeated_keys, row_rule_observed
    raw_table = next(raw for raw, silver in SILVER_OF_RAW.items() if silver == table)
    kept, observed = Feed.read(spark, source).kept(raw_table), Observation()
    rows = materialize(conform(TYPERS[table](row_rule_observed(kept, raw_table, observed)), table))
    broken = [rule for rule, n in observed.get.items() if n]
    if table in KEY_RULES and not repeated_keys(rows, table).isEmpty():
        broken.append(KEY_RULES[table][0])
    if broken:
        raise ValidationError("Silver integrity rules broken: " + ", ".join(f"{table}.{rule}" for rule in broken))
    return rows


def silver_trips(spark: SparkSession, source: str) -> DataFrame:
    """Typed trips; fails when a kept trip breaks an integrity rule."""
    return _checked(spark, source, "silver_viagem")


def silver_payments(spark: SparkSession, source: str) -> DataFrame:
    """Typed payments of kept trips with surrogate ids; fails when a kept one breaks a rule."""
    return _checked(spark, source, "silver_pagamento")


def silver_tickets(spark: SparkSession, source: str) -> DataFrame:
    """Typed outbound tickets of kept trips with surrogate ids; fails when a kept one breaks a rule."""
    return _checked(spark, source, "silver_passagem")


def silver_legs(spark: SparkSession, source: str) -> DataFrame:
    """Typed legs of kept trips with surrogate ids; fails when two kept legs share a
    (trip, sequence) or a kept leg breaks another rule."""
    return _checked(spark, source, "silver_trecho")
