"""Ledger queries: transaction search, headers, history, details and payments.

Dimension joins (customers, staff) are equi-joins that Catalyst may
broadcast when the dimension is small and shuffle otherwise; line and payment
sums are computed once per transaction before they meet the headers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from optiledger.functions.exprs import (
    full_name, local_ts, money_sum, money_text, product_type_name, transaction_type_name,
    zero_money,
)
from optiledger.plans.reports import distinct_lines, line_amounts
from optiledger.schema import REPAIR, SALE, SUM_MONEY
from optiledger.sources.tables import Tables, load_db


def _names(df: DataFrame, key: str, alias: str) -> DataFrame:
    return df.select(key, full_name().alias(alias))


def priced_sale_lines(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Distinct sale lines of existing products with brand, type and amounts.

    ``keys`` (transaction ids) optionally narrows the lines with a semi join.
    """
    lines = distinct_lines(db)
    if keys is not None:
        lines = lines.join(keys.select("transaction_id").distinct(), "transaction_id", "left_semi")
    prod = db.product.select("product_id", "brand",
                             product_type_name().alias("type_name"))
    return line_amounts(lines.join(prod, "product_id")).select(
        "transaction_id", "product_id", "brand", "type_name", "quantity", "unit_price",
        "tax_rate", "prescription_id", "sub_total", "tax_amount", "line_total",
    )


def transaction_totals(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Per transaction: summed line amounts and the amount paid so far.

    Lines and payments are aggregated separately and joined to the header on
    the transaction id, so neither multiplies the other.
    """
    tx = db.shop_transactions.select("transaction_id")
    lines = distinct_lines(db)
    pay = db.payment
    if keys is not None:
        k = keys.select("transaction_id").distinct()
        tx, lines, pay = (d.join(k, "transaction_id", "left_semi") for d in (tx, lines, pay))
    line_sums = line_amounts(lines).groupBy("transaction_id").agg(
        money_sum("sub_total").alias("sub_total"),
        money_sum("tax_amount").alias("tax_amount"),
        money_sum("line_total").alias("line_total"),
    )
    paid = pay.groupBy("transaction_id").agg(money_sum("amount_paid").alias("amount_paid"))
    return tx.join(line_sums, "transaction_id", "left").join(paid, "transaction_id", "left").select(
        "transaction_id",
        *[F.coalesce(c, zero_money()).alias(c)
          for c in ("sub_total", "tax_amount", "line_total", "amount_paid")],
    )


def search_transactions(db: Tables, customer_id: int | None = None,
                        type_name: str | None = None, start: dt.date | None = None,
                        end: dt.date | None = None) -> DataFrame:
    """Transactions with customer, staff and type names, newest first.

    Every filter is optional and only supplied ones become predicates; a
    customer id <= 0 counts as unset. The type name is compared ignoring
    case. The date range keeps ``start 00:00 <= date < end + 1 day``.
    """
    tx = db.period("shop_transactions", start, end).where(F.col("transaction_type_id").isin(1, 2))
    if customer_id is not None and customer_id > 0:
        tx = tx.where(F.col("customer_id") == customer_id)
    if type_name:
        tx = tx.where(F.upper(transaction_type_name()) == type_name.upper())
    if start is not None:
        tx = tx.where(F.col("transaction_date") >= local_ts(dt.datetime.combine(start, dt.time())))
    if end is not None:
        tx = tx.where(F.col("transaction_date")
                      < local_ts(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())))
    return (
        tx.join(_names(db.customers, "customer_id", "customer_name"), "customer_id")
        .join(_names(db.staff, "staff_id", "staff_name"), "staff_id")
        .select("transaction_id", "transaction_date", "customer_id", "customer_name",
                "staff_name", transaction_type_name().alias("type_name"), "total_amount",
                "remaining_balance")
        .orderBy(F.col("transaction_date").desc(), F.col("transaction_id").desc())
    )


def transaction_summary(db: Tables, **filters) -> DataFrame:
    """Count, total, pending balance and number still owing over a search result."""
    rows = search_transactions(db, **filters)
    return rows.agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum("total_amount").alias("total_amount"),
        money_sum("remaining_balance").alias("pending_balance"),
        F.count_if(F.col("remaining_balance") > 0).cast("long").alias("open_count"),
    )


def transaction_headers(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Header of each transaction with names and its current balance.

    This is the lookup made before a payment; ``keys`` narrows it to given
    transaction ids with a semi join.
    """
    tx = db.shop_transactions.where(F.col("transaction_type_id").isin(1, 2))
    if keys is not None:
        tx = tx.join(keys.select("transaction_id").distinct(), "transaction_id", "left_semi")
    return (
        tx.join(_names(db.customers, "customer_id", "customer_name"), "customer_id")
        .join(_names(db.staff, "staff_id", "staff_name"), "staff_id")
        .select("transaction_id", "customer_id", "customer_name", "staff_id", "staff_name",
                transaction_type_name().alias("type_name"), "transaction_date",
                "total_amount", "remaining_balance")
    )


def customer_history(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Each customer's transactions with a process label and the serving staff.

    The label is 'Satış' for sales, 'Tamir' for repairs and 'Bilinmiyor' for
    anything else. Sorted per customer, newest first, NULL dates last.
    """
    tx = db.shop_transactions
    if keys is not None:
        tx = tx.join(keys.select("customer_id").distinct(), "customer_id", "left_semi")
    label = (F.when(F.col("transaction_type_id") == 1, F.lit("Satış"))
             .when(F.col("transaction_type_id") == 2, F.lit("Tamir"))
             .otherwise(F.lit("Bilinmiyor")))
    return (
        tx.join(_names(db.staff, "staff_id", "served_by"), "staff_id")
        .select("customer_id", "transaction_id", "transaction_date",
                label.alias("process_type"), "total_amount", "remaining_balance", "served_by")
        .orderBy("customer_id", F.col("transaction_date").desc_nulls_last(),
                 F.col("transaction_id").desc())
    )


def recent_transactions(db: Tables, k: int = 5, keys: DataFrame | None = None) -> DataFrame:
    """The k latest sales and repairs of each customer, with type name.

    A per-customer window limited to k rows; Spark plans it as a
    ``WindowGroupLimit`` before the shuffle, so each task keeps at most k
    rows per customer and a hot customer (the walk-in account) costs no more
    than any other.
    """
    tx = db.shop_transactions.where(F.col("transaction_type_id").isin(1, 2))
    if keys is not None:
        tx = tx.join(keys.select("customer_id").distinct(), "customer_id", "left_semi")
    w = Window.partitionBy("customer_id").orderBy(
        F.col("transaction_date").desc_nulls_last(), F.col("transaction_id").desc()
    )
    return (
        tx.withColumn("recency", F.row_number().over(w))
        .where(F.col("recency") <= k)
        .select("customer_id", "recency", "transaction_id", "transaction_date",
                transaction_type_name().alias("type_name"), "total_amount", "remaining_balance")
    )


def transaction_details(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Detail rows: priced lines of sales, one service row per repair."""
    tx = db.shop_transactions
    if keys is not None:
        tx = tx.join(keys.select("transaction_id").distinct(), "transaction_id", "left_semi")
    sales = tx.where(F.col("transaction_type_id") == 1).select("transaction_id")
    lines = priced_sale_lines(db).join(sales, "transaction_id", "left_semi").select(
        "transaction_id", "product_id", F.lit("SALE").alias("detail_type"),
        F.col("brand").alias("item_name"), F.col("type_name").alias("category"),
        "quantity", "unit_price", "tax_rate",
        F.col("sub_total").alias("pre_tax_total"), "tax_amount",
        (F.col("sub_total") + F.col("tax_amount")).cast("decimal(19,4)").alias("total_price"),
        F.lit(None).cast("string").alias("description"),
        F.lit(None).cast("string").alias("status"),
    )
    repairs = tx.where(F.col("transaction_type_id") == 2).select(
        "transaction_id", F.lit(None).cast("long").alias("product_id"),
        F.lit("REPAIR").alias("detail_type"), F.lit("Tamir Hizmeti").alias("item_name"),
        F.lit("SERVICE").alias("category"), F.lit(1).alias("quantity"),
        F.col("total_amount").alias("unit_price"),
        F.lit(None).cast("decimal(5,2)").alias("tax_rate"),
        F.lit(None).cast("decimal(19,4)").alias("pre_tax_total"),
        F.lit(None).cast("decimal(19,4)").alias("tax_amount"),
        F.col("total_amount").alias("total_price"),
        F.col("repair_description").alias("description"),
        F.col("repair_status").alias("status"),
    )
    return lines.unionByName(repairs)


def transaction_lookup(db: Tables, keys: DataFrame) -> DataFrame:
    """Header, priced lines and payments of the given transaction ids, one row each.

    Lines (of sales, by product id) and payments (newest first, undated ones
    last) are gathered per transaction before they meet the header, so neither
    multiplies the other. Ids without a header give no row.
    """
    ids = keys.select("transaction_id").distinct()
    sales = db.shop_transactions.where(F.col("transaction_type_id") == SALE).join(ids, "transaction_id", "left_semi")
    line = F.struct("product_id", "brand", "type_name", "quantity", "unit_price", "tax_rate", "sub_total",
                    "tax_amount", "line_total")
    lines = priced_sale_lines(db, sales).where(F.col("type_name").isNotNull()).groupBy("transaction_id").agg(
        F.sort_array(F.collect_list(line)).alias("lines"))
    # Sorted by date, then id; the id leads the struct that is returned.
    dated = F.struct("payment_date", "payment_id", "amount_paid", "payment_type")
    payments = db.payment.join(ids, "transaction_id", "left_semi").groupBy("transaction_id").agg(F.transform(
        F.sort_array(F.collect_list(dated), asc=False),
        lambda p: F.struct(p.payment_id.alias("payment_id"), p.payment_date.alias("payment_date"),
                           p.amount_paid.alias("amount_paid"), p.payment_type.alias("payment_type"))).alias("payments"))
    headers = transaction_headers(db, ids)
    return headers.join(lines, "transaction_id", "left").join(payments, "transaction_id", "left").select(
        *headers.columns, *[F.coalesce(F.col(c), F.array().cast(kind)).alias(c) for c, kind in
                            (("lines", lines.schema["lines"].dataType), ("payments", payments.schema["payments"].dataType))])


def repair_status_board(db: Tables, as_of: dt.datetime) -> DataFrame:
    """Open repairs by status, oldest first, with their age in days and what is still owed.

    A repair is open until it is completed or delivered; an unknown status is
    open. Names are NULL where the customer or staff member does not exist.
    """
    status = F.lower(F.trim("repair_status"))
    repairs = db.shop_transactions.where(
        (F.col("transaction_type_id") == REPAIR) & ~F.coalesce(status.isin("completed", "delivered"), F.lit(False)))
    return (
        repairs.join(_names(db.customers, "customer_id", "customer_name"), "customer_id", "left")
        .join(_names(db.staff, "staff_id", "staff_name"), "staff_id", "left")
        .select("transaction_id", status.alias("status"),
                F.datediff(local_ts(as_of), "transaction_date").alias("age_days"), "customer_name", "staff_name",
                "repair_description", "transaction_date", "remaining_balance")
        .orderBy("status", F.col("transaction_date").asc_nulls_last(), "transaction_id")
    )


def payment_ledger(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Payments with customer name and transaction type, newest first."""
    pay = db.payment
    if keys is not None:
        pay = pay.join(keys.select("transaction_id").distinct(), "transaction_id", "left_semi")
    tx = db.shop_transactions.where(F.col("transaction_type_id").isin(1, 2)).select(
        "transaction_id", "customer_id", transaction_type_name().alias("type_name"))
    return (
        pay.join(tx, "transaction_id")
        .join(_names(db.customers, "customer_id", "customer_name"), "customer_id")
        .select("payment_id", "transaction_id", "payment_date", "amount_paid", "payment_type",
                "customer_name", "type_name")
        .orderBy(F.col("payment_date").desc_nulls_last(), F.col("payment_id").desc())
    )


def pending_transactions(db: Tables) -> DataFrame:
    """Open transactions with customer name, dd/MM/yyyy date and a picker label."""
    tx = db.shop_transactions.where(F.col("remaining_balance") > 0)
    return (
        tx.join(_names(db.customers, "customer_id", "customer_name"), "customer_id")
        .select(
            "transaction_id", "total_amount", "remaining_balance",
            F.date_format("transaction_date", "dd/MM/yyyy").alias("date_text"),
            "customer_name",
            F.concat(F.lit("#"), F.col("transaction_id").cast("string"), F.lit(" - "),
                     F.col("customer_name"), F.lit(" (Balance: "),
                     money_text("remaining_balance"), F.lit(" TL)")).alias("display_text"),
            "transaction_date",
        )
        .orderBy(F.col("transaction_date").desc(), F.col("transaction_id").desc())
        .drop("transaction_date")
    )


def payment_status(db: Tables) -> DataFrame:
    """Completed when nothing is owed, Partial when part is paid, else Unpaid."""
    return db.shop_transactions.select(
        "transaction_id",
        F.when(F.col("remaining_balance") == 0, F.lit("Completed"))
        .when(F.col("remaining_balance") < F.col("total_amount"), F.lit("Partial"))
        .otherwise(F.lit("Unpaid")).alias("payment_status"),
    )


def ledger_reconciliation(db: Tables) -> DataFrame:
    """Transactions whose total disagrees with their lines or their payments.

    ``line_gap`` = total - summed line totals (sales only); ``payment_gap``
    = total - balance - payments. Both sums are per-transaction aggregates
    joined to the header, so lines and payments never multiply.
    """
    totals = transaction_totals(db).select("transaction_id", "line_total",
                                           F.col("amount_paid").alias("paid"))
    tx = db.shop_transactions.select("transaction_id", "transaction_type_id", "total_amount",
                                     "remaining_balance")
    out = tx.join(totals, "transaction_id").select(
        "transaction_id", "transaction_type_id", "total_amount", "remaining_balance",
        "line_total", "paid",
        F.when(F.col("transaction_type_id") == 1,
               F.col("total_amount") - F.col("line_total")).cast(SUM_MONEY).alias("line_gap"),
        (F.col("total_amount") - F.col("remaining_balance") - F.col("paid")).cast(SUM_MONEY)
        .alias("payment_gap"),
    )
    return out.where((F.col("line_gap") != 0) | (F.col("payment_gap") != 0))


def basket_lines(db: Tables, baskets: DataFrame | None = None) -> DataFrame:
    """One row per product entry of each distinct basket, paired by position.

    Quantities pair with products by position; a NULL or missing quantity
    reads as 1. Entries with product id <= 0 or quantity <= 0 are marked
    skipped. The product type comes from a join to the catalog.
    """
    b = (db.baskets if baskets is None else baskets).dropDuplicates()
    entries = b.select(
        "seq", F.posexplode("product_ids").alias("position", "product_id"), "quantities",
    ).select(
        "seq", F.col("position").cast("int").alias("position"), "product_id",
        F.coalesce(F.get(F.col("quantities"), F.col("position")), F.lit(1))
        .cast("int").alias("quantity"),
    )
    types = db.product.select("product_id", "product_type_id")
    return entries.join(types, "product_id", "left").select(
        "seq", "position", "product_id", "quantity",
        F.when(F.col("product_id") > 0, F.col("product_type_id")).alias("product_type_id"),
        ((F.col("product_id") <= 0) | (F.col("quantity") <= 0)).alias("skipped"),
    )


def priced_sale_lines_job(spark, source: str) -> DataFrame:
    return priced_sale_lines(load_db(spark, source))


def transaction_totals_job(spark, source: str) -> DataFrame:
    return transaction_totals(load_db(spark, source))


def transaction_summary_job(spark, source: str) -> DataFrame:
    return transaction_summary(load_db(spark, source))


def transaction_headers_job(spark, source: str) -> DataFrame:
    return transaction_headers(load_db(spark, source))


def customer_history_job(spark, source: str) -> DataFrame:
    return customer_history(load_db(spark, source))


def recent_transactions_job(spark, source: str) -> DataFrame:
    return recent_transactions(load_db(spark, source))


def transaction_details_job(spark, source: str) -> DataFrame:
    return transaction_details(load_db(spark, source))


def payment_ledger_job(spark, source: str) -> DataFrame:
    return payment_ledger(load_db(spark, source))


def pending_transactions_job(spark, source: str) -> DataFrame:
    return pending_transactions(load_db(spark, source))


def payment_status_job(spark, source: str) -> DataFrame:
    return payment_status(load_db(spark, source))


def ledger_reconciliation_job(spark, source: str) -> DataFrame:
    return ledger_reconciliation(load_db(spark, source))


def basket_lines_job(spark, source: str) -> DataFrame:
    return basket_lines(load_db(spark, source))


def requested_transactions_job(spark, source: str) -> DataFrame:
    """The detail page of every transaction that a payment request names."""
    db = load_db(spark, source)
    return transaction_lookup(db, db.payment_requests)


def repair_status_board_job(spark, source: str, as_of: dt.datetime) -> DataFrame:
    return repair_status_board(load_db(spark, source), as_of)
