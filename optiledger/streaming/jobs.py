"""Stream jobs over a table folder: run to completion, then read the result table.

Each job reads its request table as a file stream, keeps its progress and
output under ``work`` (by default a fresh folder in the session's shared
checkpoint folder), runs until all available input is processed
(``availableNow``), and returns the output table as a DataFrame. Called again
with the same ``work``, it goes on with the input that is new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from optiledger.sources.storage import new_folder
from optiledger.sources.tables import load_table
from optiledger.streaming.admission import (
    admit_payments, admit_stock, latest_decisions, malformed_requests, read_stream,
)
from optiledger.streaming.daily_totals import daily_totals_stream, read_latest, run_daily_totals


def stream_balances(spark: SparkSession, source: str, work: str | None = None,
                    files_per_batch: int | None = None) -> DataFrame:
    """Payment decisions; malformed request rows go to ``quarantine``."""
    work = work or new_folder(spark, "stream-balances")
    requests = read_stream(spark, source, "payment_requests", files_per_batch)
    malformed = requests.where(malformed_requests(requests)).writeStream.format("parquet").option(
        "path", f"{work}/quarantine").option("checkpointLocation", f"{work}/checkpoint-quarantine")
    malformed.trigger(availableNow=True).start().awaitTermination()
    admit_payments(requests, lambda: load_table(spark, source, "shop_transactions"), work,
                   f"{work}/checkpoint")
    return latest_decisions(spark, work, ["seq"])


def stream_stock(spark: SparkSession, source: str, work: str | None = None,
                 files_per_batch: int | None = None) -> DataFrame:
    """Stock decisions of basket entries."""
    work = work or new_folder(spark, "stream-stock")
    admit_stock(read_stream(spark, source, "baskets", files_per_batch),
                lambda: load_table(spark, source, "product"), work, f"{work}/checkpoint")
    return latest_decisions(spark, work, ["seq", "position"])


def stream_daily_totals(spark: SparkSession, source: str, work: str | None = None) -> DataFrame:
    """Revenue, transactions and collections per day."""
    work = work or new_folder(spark, "stream-daily")
    totals = daily_totals_stream(read_stream(spark, source, "shop_transactions"),
                                 read_stream(spark, source, "payment"))
    run_daily_totals(totals, f"{work}/daily", f"{work}/checkpoint")
    return read_latest(spark, f"{work}/daily")
