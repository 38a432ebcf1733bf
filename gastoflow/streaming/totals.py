"""Payment totals per agency, up to date after every micro-batch of archives.

Each batch adds a file set with what it brought: its trips with their agency, and
its payments summed per trip id.  A payment may arrive before its trip, so the two
meet only when the totals are read, which costs a pass over these sums and not
over the payments.  A batch counts once its number is listed in ``batches``.  One
that is run again after a stop is skipped if it is listed; if not, its files of
the first attempt are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from gastoflow.functions.text import ci
from gastoflow.operators.collation import ci_group, ci_sum
from gastoflow.operators.joins import bounded_broadcast
from gastoflow.plans.layers import read_or_empty
from gastoflow.plans.silver import kept_trip_rows, type_payments, type_trips, usable_rows
from gastoflow.session import new_run_id
from gastoflow.streaming.ingest import archive_stream, raw_rows, stream_locations

SUMS = "id_viagem string, orgao string, qtd_pagamentos long, total_pago decimal(20,2), run string"
BATCHES = "batch long, run string"
#: Most batches whose names are broadcast; more are joined by a shuffle.
BROADCAST_BATCHES = 1_000_000


def add_batch(archives: DataFrame, batch: int, folder: str) -> None:
    """Add what a batch of archives brought to the sums in ``folder``, once however often it is called."""
    spark = archives.sparkSession
    if not read_or_empty(spark, f"{folder}/batches", BATCHES).where(F.col("batch") == batch).isEmpty():
        return
    trips = type_trips(kept_trip_rows(raw_rows(archives, "raw_viagem"))) \
        .select("id_viagem", F.col("nome_orgao_superior").alias("orgao"))
    payments = type_payments(usable_rows(raw_rows(archives, "raw_pagamento"), "raw_pagamento")).groupBy("id_viagem") \
        .agg(F.count(F.lit(1)).alias("qtd_pagamentos"), F.sum("valor").cast("decimal(20,2)").alias("total_pago"))
    run = new_run_id()
    trips.unionByName(payments, allowMissingColumns=True).write.parquet(f"{folder}/sums/run={run}")
    spark.createDataFrame([(batch, run)], BATCHES).coalesce(1).write.mode("append").parquet(f"{folder}/batches")


def agency_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Payments per agency of the paid trip over all batches added so far."""
    added = bounded_broadcast(read_or_empty(spark, f"{folder}/batches", BATCHES).select("run"), BROADCAST_BATCHES)
    sums = read_or_empty(spark, f"{folder}/sums", SUMS).join(added, "run", "left_semi")
    trips = sums.where("orgao IS NOT NULL").select(F.col("id_viagem").alias("trip_id"), "orgao")
    paid = sums.where("qtd_pagamentos IS NOT NULL").groupBy("id_viagem") \
        .agg(F.sum("qtd_pagamentos").alias("qtd_pagamentos"), F.sum("total_pago").alias("total_pago"))
    return ci_group(paid.join(trips, ci("id_viagem") == ci("trip_id")), ["orgao"],
                    [ci_sum("qtd_pagamentos", "qtd_pagamentos", "bigint"), ci_sum("total_pago", "total_pago", "decimal(20,2)")])


def start_agency_totals(archives: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the sums in ``folder`` up to date with a stream of archives; each ``archive_path`` counts once."""
    first_seen = archives.select("archive_path", "content").dropDuplicates(["archive_path"])
    trigger = {"availableNow": True} if available_now else {"processingTime": "1 minute"}
    return first_seen.writeStream.foreachBatch(lambda rows, batch: add_batch(rows, batch, folder)) \
        .option("checkpointLocation", checkpoint).trigger(**trigger).start()


def streaming_agency_payment_totals(spark: SparkSession, source: str) -> DataFrame:
    """Take in all archives that have arrived and return the totals so far."""
    warehouse, checkpoint = stream_locations(spark, source)
    folder = f"{warehouse.root}/agency_totals"
    start_agency_totals(archive_stream(spark, source), folder, f"{checkpoint}/agency_totals").awaitTermination()
    return agency_totals(spark, folder)
