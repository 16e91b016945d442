"""Continuous admission of payments and stock changes.

Requests arrive as a stream in any order, possibly more than once. Every
micro-batch stores its requests in a log, then takes the keys it touches (a
transaction, a product) and decides all their logged requests again with the
batch operators of :mod:`optiledger.plans.writes`, from the amount each key
had when it was first seen. A request that comes before earlier ones of its
key thus ends up with the decision that its ``seq`` deserves, and results do
not depend on where micro-batches are cut or the query is restarted.

Below ``output`` lie ``requests``, ``opening`` and ``decisions``, one folder
per micro-batch each. Folders are only added to: a micro-batch that runs again
after a failure repeats its rows, and readers take a request once and its
latest decision (:func:`latest_decisions`). Requests and opening amounts are
stored by bucket, a hash of the key, and a micro-batch reads only the buckets
of its own keys.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optiledger.plans import writes
from optiledger.schema import SCHEMAS
from optiledger.sources.tables import Tables, table_path


def read_stream(spark: SparkSession, source: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A table read as a file stream with its declared schema.

    A table stored as a folder of part files is streamed as that folder, so
    new part files arriving there are picked up; a table stored as a single
    file is streamed from its parent folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(source, name)
    local = path.removeprefix("file:")
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(
            os.path.dirname(local))
    return reader.parquet(path)


def malformed_requests(requests: DataFrame) -> Column:
    """Request rows that cannot be decided: no seq, transaction or request time."""
    return (F.col("seq").isNull() | F.col("transaction_id").isNull()
            | F.col("requested_at").isNull())


def stock_entries(baskets: DataFrame) -> DataFrame:
    """Basket entries that change stock; a missing quantity counts as one."""
    return baskets.where(F.col("seq").isNotNull()).select(
        "seq", F.posexplode("product_ids").alias("position", "product_id"), "quantities",
    ).select(
        "seq", F.col("position").cast("int").alias("position"), "product_id",
        F.coalesce(F.get(F.col("quantities"), F.col("position")), F.lit(1)).cast("int")
        .alias("delta"),
    ).where((F.col("product_id") > 0) & (F.col("delta") > 0))


def run_to_end(stream: DataFrame, handle: Callable[[DataFrame, int], None],
               checkpoint: str) -> None:
    """Pass all available input to ``handle`` in micro-batches and wait for the end."""
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


BUCKET = "bucket"
DEFAULT_BUCKETS = 64


def append_to_log(rows: DataFrame, key: str, folder: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Store rows in ``folder``, one folder per hash of their key within it."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    rows.withColumn(BUCKET, bucket).repartition(BUCKET).write.mode("append").partitionBy(BUCKET).parquet(folder)


def logged_rows(spark: SparkSession, log: str, schema: T.StructType, keys: DataFrame, key: str,
                buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """All rows of a log whose key is one of ``keys``, with their ``batch``; other buckets are not read."""
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
    touched = [r[0] for r in keys.select(bucket).distinct().collect()]
    return read_log(spark, log, schema).where(F.col(BUCKET).isin(touched)).drop(BUCKET).join(keys, key, "left_semi")


def read_log(spark: SparkSession, log: str, schema: T.StructType) -> DataFrame:
    folders = [T.StructField("batch", T.LongType()), T.StructField(BUCKET, T.IntegerType())]
    return spark.read.schema(T.StructType(schema.fields + folders)).option("basePath", log).parquet(log)


def _admit(stream: DataFrame, key: str, order: list[str], amount: str,
           stored: Callable[[], DataFrame], decide: Callable[[DataFrame, DataFrame], DataFrame],
           output: str, checkpoint: str) -> None:
    spark = stream.sparkSession

    def admit(batch: DataFrame, batch_id: int) -> None:
        own = f"batch={batch_id:012d}"
        append_to_log(batch, key, f"{output}/requests/{own}")
        keys = read_log(spark, f"{output}/requests", batch.schema).where(F.col("batch") == batch_id).select(
            key).distinct()
        amounts = stored().select(key, amount)
        append_to_log(amounts.join(keys, key, "left_semi"), key, f"{output}/opening/{own}")
        requests = logged_rows(spark, f"{output}/requests", batch.schema, keys, key).drop("batch").dropDuplicates(order)
        opening = logged_rows(spark, f"{output}/opening", amounts.schema, keys, key).groupBy(key).agg(
            F.min(F.struct("batch", amount))[amount].alias(amount))
        decide(requests, opening).withColumn("decided_at", F.current_timestamp()).write.mode(
            "append").parquet(f"{output}/decisions/{own}")

    run_to_end(stream, admit, checkpoint)


def admit_payments(requests: DataFrame, ledger: Callable[[], DataFrame], output: str,
                   checkpoint: str) -> None:
    """Decide a stream of payment requests against the balances of ``ledger()``.

    ``ledger`` is read anew in each micro-batch, so sales opened since the
    start are known. Malformed rows are not decided.
    """
    def decide(asked: DataFrame, opening: DataFrame) -> DataFrame:
        return writes.apply_payments(
            Tables(asked.sparkSession, None, {"shop_transactions": opening}), asked).output

    stream = requests.where(~malformed_requests(requests)).select(
        "seq", "transaction_id", "amount_paid")
    _admit(stream, "transaction_id", ["seq"], "remaining_balance", ledger, decide, output, checkpoint)


def admit_stock(baskets: DataFrame, products: Callable[[], DataFrame], output: str,
                checkpoint: str) -> None:
    """Decide a stream of basket entries against the stock of ``products()``."""
    def decide(asked: DataFrame, opening: DataFrame) -> DataFrame:
        return writes.apply_stock_deltas(
            Tables(asked.sparkSession, None, {"product": opening}), asked).output

    _admit(stock_entries(baskets), "product_id", ["seq", "position"], "stock_quantity", products,
           decide, output, checkpoint)


def latest_decisions(spark: SparkSession, output: str, order: list[str]) -> DataFrame:
    """The current decision of every request that was stored under ``output``."""
    decisions = spark.read.parquet(f"{output}/decisions")
    columns = [c for c in decisions.columns if c not in ("batch", "decided_at")]
    return decisions.groupBy(*order).agg(
        F.max_by(F.struct(*columns), F.struct("batch", "decided_at")).alias("_latest")
    ).select("_latest.*")
