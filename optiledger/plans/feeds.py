"""JSON feeds for the shop's forms.

Three feeds: open transactions for the payment picker, every prescription
for the prescription picker, and the product-to-type map of sellable
products. Each element is one JSON document built with ``to_json`` on the
executors; NULL fields are written as ``null``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optiledger.plans.catalog import sellable_products
from optiledger.plans.ledger import pending_transactions
from optiledger.plans.people import feed_label
from optiledger.sources.tables import Tables

JSON_OPTIONS = {"ignoreNullFields": "false"}


def _feed(df: DataFrame, name: str, key: str, fields: list) -> DataFrame:
    return df.select(F.lit(name).alias("feed"), F.col(key).alias("key"),
                     F.to_json(F.struct(*fields), JSON_OPTIONS).alias("json"))


# Money fields written without trailing zeros ('7734.639', '100').
MONEY_FIELDS = ("totalAmount", "remainingBalance")


def _plain_numbers(json: F.Column, fields=MONEY_FIELDS) -> F.Column:
    """Drop trailing zeros (and a bare decimal point) from the named number fields."""
    names = "|".join(fields)
    json = F.regexp_replace(json, rf'("(?:{names})":-?[0-9]+\.[0-9]*?)0+([,}}])', "$1$2")
    return F.regexp_replace(json, rf'("(?:{names})":-?[0-9]+)\.([,}}])', "$1$2")


def open_transactions_feed(db: Tables) -> DataFrame:
    p = pending_transactions(db)
    feed = _feed(p, "open_transactions", "transaction_id", [
        F.col("transaction_id").alias("transactionID"),
        F.col("total_amount").alias("totalAmount"),
        F.col("remaining_balance").alias("remainingBalance"),
        F.col("date_text").alias("transactionDate"),
        F.col("customer_name").alias("customerName"),
    ])
    return feed.withColumn("json", _plain_numbers(F.col("json")))


def prescriptions_feed(db: Tables) -> DataFrame:
    rx = db.prescription
    return _feed(rx, "prescriptions", "prescription_id", [
        F.col("prescription_id").alias("id"),
        F.date_format("date_of_prescription", "yyyy-MM-dd").alias("date"),
        F.coalesce("doctor_name", F.lit("")).alias("doctor"),
        feed_label().alias("display"),
    ])


def product_types_feed(db: Tables) -> DataFrame:
    return _feed(sellable_products(db), "product_types", "product_id", [
        F.col("product_id").alias("productId"), F.col("product_type_id").alias("typeId"),
    ])


def json_feeds(db: Tables) -> DataFrame:
    """All three feeds as (feed, key, json)."""
    return (open_transactions_feed(db).unionByName(prescriptions_feed(db))
            .unionByName(product_types_feed(db)))


def write_feeds(db: Tables, target: str) -> None:
    """Write each feed as a folder of JSON lines under ``target``."""
    for name, df in (("open_transactions", open_transactions_feed(db)),
                     ("prescriptions", prescriptions_feed(db)),
                     ("product_types", product_types_feed(db))):
        df.select(F.col("json").alias("value")).write.mode("errorifexists").text(
            f"{target.rstrip('/')}/{name}")
