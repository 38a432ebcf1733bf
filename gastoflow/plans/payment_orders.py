"""Reports on dated payment orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gastoflow.functions.parse import parse_amount
from gastoflow.functions.text import ci, is_blank, strip_spaces
from gastoflow.operators.collation import canonicalize
from gastoflow.plans.audit import row_digest
from gastoflow.plans.silver import Feed, usable_rows


def agency_monthly_reconciliation_of(trips: DataFrame, orders: DataFrame) -> DataFrame:
    """Net trip cost by start month against payments by payment month, per trip agency.

    Orders are summed per trip id and month before they meet the trips.  Rows
    without a date form a month of their own, outside the running difference.
    """
    month = lambda date: F.trunc(date, "MM").alias("mes")
    trips = canonicalize(trips.select("id_viagem", "nome_orgao_superior", "data_inicio", "valor_total"),
                         ["nome_orgao_superior"]).withColumnRenamed("nome_orgao_superior", "orgao")
    costs = trips.groupBy("orgao", month("data_inicio")).agg(
        F.count(F.lit(1)).alias("qtd_viagens"), F.sum("valor_total").alias("custo_viagens"))
    paid = orders.where(~is_blank("tipo_pagamento")).groupBy("id_viagem", month("data_pagamento")).agg(
        F.count(F.lit(1)).alias("qtd_pagamentos"), F.sum("valor").alias("total_pago"))
    agency = trips.select(F.col("id_viagem").alias("trip_id"), "orgao")
    payments = paid.join(agency, ci("id_viagem") == ci("trip_id")).drop("id_viagem", "trip_id")

    total = lambda name, kind: F.coalesce(F.sum(name), F.lit(0)).cast(kind).alias(name)
    months = costs.unionByName(payments, allowMissingColumns=True).groupBy("orgao", "mes").agg(
        total("qtd_viagens", "bigint"), total("custo_viagens", "decimal(22,2)"),
        total("qtd_pagamentos", "bigint"), total("total_pago", "decimal(22,2)"))
    dated = F.col("mes").isNotNull()
    so_far = F.sum(F.when(dated, F.col("diferenca"))).over(Window.partitionBy("orgao").orderBy("mes"))
    return months.withColumn("diferenca", (F.col("total_pago") - F.col("custo_viagens")).cast("decimal(23,2)")) \
        .withColumn("diferenca_acumulada", F.when(dated, so_far).cast("decimal(24,2)"))


def payment_order_reconciliation_of(trips: DataFrame, raw_payments: DataFrame, orders: DataFrame) -> DataFrame:
    """Trips and payment types whose payments and orders do not add up, with the likely reason.

    ``excess`` is what lines repeated in full add to the payments.  Both sides are
    summed per trip id and type before they meet the trips.
    """
    kind = strip_spaces("tipo_pagamento").alias("tipo")
    lines = usable_rows(raw_payments, "raw_pagamento") \
        .select("id_viagem", kind, parse_amount("valor").alias("valor"), row_digest(raw_payments.columns).alias("line")) \
        .groupBy("id_viagem", "tipo", "valor", "line").agg(F.count(F.lit(1)).alias("n"))
    paid = lines.groupBy("id_viagem", "tipo").agg(
        F.sum("n").alias("qtd_pagamentos"), F.sum(F.col("valor") * F.col("n")).alias("total_pago"),
        F.sum(F.col("valor") * (F.col("n") - 1)).alias("excess"))
    ordered = orders.where(~is_blank("tipo_pagamento")).groupBy("id_viagem", kind).agg(
        F.count(F.lit(1)).alias("qtd_ordens"), F.sum("valor").alias("total_ordens"))
    stored = trips.select(F.col("id_viagem").alias("trip_id"))
    both = paid.unionByName(ordered, allowMissingColumns=True).join(stored, ci("id_viagem") == ci("trip_id"))
    total = lambda name, type_: F.coalesce(F.sum(name), F.lit(0)).cast(type_).alias(name)
    sums = canonicalize(both, ["tipo"]).groupBy(F.col("trip_id").alias("id_viagem"), "tipo").agg(
        total("qtd_pagamentos", "bigint"), total("total_pago", "decimal(20,2)"), total("qtd_ordens", "bigint"),
        total("total_ordens", "decimal(22,2)"), total("excess", "decimal(20,2)"))
    reason = F.when(F.col("qtd_ordens") == 0, "sem_ordem").when(F.col("qtd_pagamentos") == 0, "sem_pagamento") \
        .when(F.col("diferenca") == F.col("excess"), "linha_repetida").otherwise("valor")
    return sums.withColumn("diferenca", (F.col("total_pago") - F.col("total_ordens")).cast("decimal(23,2)")) \
        .where("diferenca <> 0 OR qtd_ordens = 0 OR qtd_pagamentos = 0").withColumn("motivo", reason).drop("excess")


def read_orders(spark: SparkSession, source: str) -> DataFrame:
    return spark.read.parquet(f"{source.rstrip('/')}/ordens_bancarias.parquet")


def agency_monthly_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Timing gaps between the cost of trips and their payment, per agency and month."""
    return agency_monthly_reconciliation_of(Feed.read(spark, source).trips, read_orders(spark, source))


def payment_order_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Payments that the paying system's orders do not bear out, and orders without a payment."""
    feed = Feed.read(spark, source)
    return payment_order_reconciliation_of(feed.trips, feed.raw.pagamento, read_orders(spark, source))
