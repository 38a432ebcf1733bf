"""Stored layers follow the Raw tables they are built from."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from gastoflow.functions.parse import parse_amount
from gastoflow.operators.graph import connected_components
from gastoflow.plans.layers import Warehouse
from gastoflow.plans.refresh import gold_payments_by_agency, silver_refresh, top_paying_agencies
from gastoflow.plans.validation import ValidationError
from gastoflow.schemas import RAW_TABLES
from gastoflow.sources.archives import iter_member_records


@pytest.fixture
def raw_copy(spark, sf0001, scratch_dir):
    """A folder with the Raw tables, written by the function it comes with."""
    def write(folder, change=lambda name, df: df):
        for name in RAW_TABLES:
            change(name, spark.read.parquet(f"{sf0001}/{name}.parquet")).write.mode("overwrite").parquet(
                f"{folder}/{name}.parquet")
    return scratch_dir, write


def test_gold_follows_a_new_payment(spark, raw_copy):
    folder, write = raw_copy
    write(folder)
    before = {r["orgao"]: r["total_pago"] for r in gold_payments_by_agency(spark, folder).collect()}
    top = top_paying_agencies(spark, folder).first()
    paid = spark.read.parquet(f"{folder}/raw_viagem.parquet").where(F.col("nome_orgao_superior") == top[0]).first()

    def add_payment(name, df):
        if name != "raw_pagamento":
            return df
        return df.unionByName(df.limit(1).withColumn("id_viagem", F.lit(paid["id_viagem"]))
                              .withColumn("valor", F.lit("1.000.000,25")))

    write(folder, add_payment)
    after = {r["orgao"]: r["total_pago"] for r in gold_payments_by_agency(spark, folder).collect()}
    assert after[top[0]] - before[top[0]] == Decimal("1000000.25")
    assert after[top[0]] in list(top_paying_agencies(spark, folder).first())


def test_gold_reads_trips_and_payments_only(spark, raw_copy):
    """A repeated leg, which Silver rejects, changes nothing; unchanged tables are not built again."""
    folder, write = raw_copy
    write(folder, lambda name, df: df.unionByName(df.where("sequencia_trecho <> ''").limit(1)) if name == "raw_trecho" else df)
    with pytest.raises(ValidationError):
        silver_refresh(spark, folder)
    first = sorted(map(tuple, gold_payments_by_agency(spark, folder).collect()))
    assert first and top_paying_agencies(spark, folder).count() == min(10, len(first))
    built = Warehouse.for_source(spark, folder).published().folders
    assert sorted(map(tuple, gold_payments_by_agency(spark, folder).collect())) == first
    again = Warehouse.for_source(spark, folder).published().folders
    assert {t for t in built if built[t] != again[t]} == {"gold_pagamentos_por_orgao"}


def test_a_table_without_rows_is_counted(spark, raw_copy):
    folder, write = raw_copy
    write(folder, lambda name, df: df.limit(0) if name == "raw_passagem" else df)
    counts = {r["table_name"]: r["rows_written"] for r in silver_refresh(spark, folder).collect()}
    assert len(counts) == 4 and counts["silver_passagem"] == 0


def test_a_record_of_one_empty_field_is_no_blank_line():
    assert list(iter_member_records(b'a;b\r\n""\r\n\r\n1;2\r\n')) == [[""], ["1", "2"]]


def test_a_line_feed_after_an_amount_is_no_amount(spark):
    rows = spark.createDataFrame([("12,50",), ("12,50\n",)], "v string").select(parse_amount("v").alias("v")).collect()
    assert [r["v"] for r in rows][0] == Decimal("12.50")


def test_a_long_chain_is_one_component(spark):
    nodes = spark.range(300).toDF("id")
    edges = nodes.where("id > 0").select(F.col("id").alias("src"), (F.col("id") - 1).alias("dst"))
    assert {r["component"] for r in connected_components(nodes, edges).collect()} == {0}
