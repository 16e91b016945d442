"""Running per-day revenue, transaction count and collections.

Transactions and payments are read as two streams, projected to one shape
and unioned, then aggregated per calendar day. No watermark is set, so a
row counts however late it arrives; the state holds one row per calendar
day, which stays small at any data size. Each micro-batch rewrites the
per-day table (complete mode) into a folder named by its batch id, so a
replayed batch overwrites its own output and readers take the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.functions.exprs import money_sum


def daily_totals_stream(transactions: DataFrame, payments: DataFrame) -> DataFrame:
    tx = transactions.where(F.col("transaction_date").isNotNull()).select(
        F.to_date("transaction_date").alias("report_date"),
        F.col("total_amount").alias("revenue"), F.lit(1).alias("n"),
        F.lit(None).cast("decimal(19,4)").alias("cash"))
    pay = payments.where(F.col("payment_date").isNotNull()).select(
        F.to_date("payment_date").alias("report_date"),
        F.lit(None).cast("decimal(19,4)").alias("revenue"), F.lit(0).alias("n"),
        F.col("amount_paid").alias("cash"))
    return tx.unionByName(pay).groupBy("report_date").agg(
        money_sum("revenue").alias("revenue"),
        F.sum("n").cast("long").alias("transaction_count"),
        money_sum("cash").alias("collections"),
    )


def run_daily_totals(totals: DataFrame, output: str, checkpoint: str) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={batch_id:012d}")

    q = (totals.writeStream.outputMode("complete").foreachBatch(write)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def read_latest(spark: SparkSession, output: str) -> DataFrame:
    """The per-day table written by the latest completed micro-batch."""
    allbatches = spark.read.parquet(output)
    latest = allbatches.agg(F.max("batch").alias("batch"))
    return allbatches.join(F.broadcast(latest), "batch", "left_semi").drop("batch")
