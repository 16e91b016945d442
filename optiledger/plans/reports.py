"""Financial, staff, receivable and inventory reports.

Every report is a lazy DataFrame. Facts are aggregated before they meet a
dimension (early aggregation), date filters are written on the raw
timestamp column so that Parquet statistics and month partitions prune, and
all money is summed exactly as ``decimal(38,4)``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from optiledger.functions.calendar import (
    days_between, ledger_span, months_between, previous_month,
)
from optiledger.functions.exprs import (
    full_name, line_total, local_ts, money_sum, product_type_name, sub_total, tax_amount,
    zero_money,
)
from optiledger.operators.ordering import global_position, small_position
from optiledger.schema import REPORT_LOW_STOCK, SUM_MONEY, SUM_PRICE
from optiledger.sources.tables import Tables, load_db

SUMMARY_COLUMNS = ["report_date", "total_revenue", "cash_collected",
                   "total_remaining_balance", "transaction_count"]


def _daily_facts(db: Tables, start: dt.datetime | None = None,
                 end: dt.datetime | None = None) -> DataFrame:
    """Transactions of type 1 and 2 and all payments, as one zero-padded union.

    A union rather than a join of the two fact tables, so neither multiplies
    the other. ``start <= ts < end`` is applied to each side's raw timestamp.
    """
    tx = db.period("shop_transactions", start, end).where(F.col("transaction_type_id").isin(1, 2))
    pay = db.period("payment", start, end)
    if start is not None:
        tx = tx.where(F.col("transaction_date") >= local_ts(start))
        pay = pay.where(F.col("payment_date") >= local_ts(start))
    if end is not None:
        tx = tx.where(F.col("transaction_date") < local_ts(end))
        pay = pay.where(F.col("payment_date") < local_ts(end))
    tx = tx.select(
        F.to_date("transaction_date").alias("report_date"),
        F.col("total_amount").alias("revenue"),
        F.lit(None).cast("decimal(19,4)").alias("cash"),
        F.col("remaining_balance").alias("balance"),
        F.lit(1).alias("n"),
    )
    pay = pay.select(
        F.to_date("payment_date").alias("report_date"),
        F.lit(None).cast("decimal(19,4)").alias("revenue"),
        F.col("amount_paid").alias("cash"),
        F.lit(None).cast("decimal(19,4)").alias("balance"),
        F.lit(0).alias("n"),
    )
    return tx.unionByName(pay)


def _summarise(facts: DataFrame, *keys) -> DataFrame:
    return facts.groupBy(*keys).agg(
        money_sum("revenue").alias("total_revenue"),
        money_sum("cash").alias("cash_collected"),
        money_sum("balance").alias("total_remaining_balance"),
        F.sum("n").cast("long").alias("transaction_count"),
    )


def daily_financial_summary(db: Tables) -> DataFrame:
    """Per calendar day: revenue, collections, remaining balance, transaction count.

    Revenue and balance come from sales and repairs dated that day (the
    balance as stored today); collections from every payment dated that day,
    whatever its type. Days with only payments show zeros for the transaction
    figures. NULL timestamps form one row with a NULL date.
    """
    return _summarise(_daily_facts(db), "report_date").select(*SUMMARY_COLUMNS)


def daily_report(db: Tables, dates: Iterable[dt.date]) -> DataFrame:
    """The daily summary for the requested days, with zeros on idle days.

    The requested days are a short driver-side list, turned into rows by one
    literal array expression; the facts are cut to their time span before
    aggregating, and the list is broadcast.
    """
    days = sorted(set(dates))
    if not days:
        raise ValueError("no dates requested")
    start = dt.datetime.combine(days[0], dt.time())
    end = dt.datetime.combine(days[-1] + dt.timedelta(days=1), dt.time())
    dates = ", ".join(f"DATE'{d.isoformat()}'" for d in days)
    wanted = db.spark.range(1).select(F.expr(f"explode(array({dates})) AS report_date"))
    summary = _summarise(
        _daily_facts(db, start, end).join(F.broadcast(wanted), "report_date", "left_semi"),
        "report_date",
    )
    return (
        F.broadcast(wanted).join(summary, "report_date", "left")
        .select(
            "report_date",
            F.coalesce("total_revenue", zero_money()).alias("total_revenue"),
            F.coalesce("cash_collected", zero_money()).alias("cash_collected"),
            F.coalesce("total_remaining_balance", zero_money()).alias("total_remaining_balance"),
            F.coalesce("transaction_count", F.lit(0).cast("long")).alias("transaction_count"),
        )
    )


def monthly_financial_report(db: Tables, periods: Iterable[tuple[int, int]]) -> DataFrame:
    """Per requested (year, month): the daily summary summed over the month.

    ``period`` reads '2024 - 3'. Months without data show zeros. The facts
    are cut to the requested span on the raw timestamps before grouping.
    """
    months = sorted(set(periods))
    if not months:
        raise ValueError("no periods requested")
    (y0, m0), (y1, m1) = months[0], months[-1]
    start = dt.datetime(y0, m0, 1)
    end = dt.datetime(y1 + (m1 == 12), m1 % 12 + 1, 1)
    pairs = ", ".join(f"struct({int(y)} AS year, {int(m)} AS month)" for y, m in months)
    wanted = db.spark.range(1).select(F.expr(f"inline(array({pairs}))"))
    facts = _daily_facts(db, start, end).select(
        F.year("report_date").alias("year"), F.month("report_date").alias("month"),
        "revenue", "cash", "balance", "n",
    )
    monthly = _summarise(facts, "year", "month")
    return (
        F.broadcast(wanted).join(monthly, ["year", "month"], "left")
        .select(
            F.concat(F.col("year").cast("string"), F.lit(" - "),
                     F.col("month").cast("string")).alias("period"),
            F.coalesce("total_revenue", zero_money()).alias("total_revenue"),
            F.coalesce("cash_collected", zero_money()).alias("cash_inflow"),
            F.coalesce("total_remaining_balance", zero_money()).alias("pending_receivables"),
            F.coalesce("transaction_count", F.lit(0).cast("long")).alias("transaction_count"),
        )
    )


def staff_performance(db: Tables, start: dt.date, end: dt.date,
                      whole_end_day: bool = False) -> DataFrame:
    """Per staff member: number and revenue of sales in the range, ranked.

    A sale counts when ``start 00:00 <= transaction_date <= end 00:00`` (so
    the end day counts only at midnight), or the whole end day with
    ``whole_end_day``. Repairs never count. Idle staff show 0 and 0. Rank 1
    is the highest revenue; ties go to the smaller staff id.
    """
    lo = dt.datetime.combine(start, dt.time())
    hi = dt.datetime.combine(end, dt.time())
    tx = db.period("shop_transactions", start, end).where(
        (F.col("transaction_type_id") == 1) & (F.col("transaction_date") >= local_ts(lo))
    )
    if whole_end_day:
        tx = tx.where(F.col("transaction_date") < local_ts(hi + dt.timedelta(days=1)))
    else:
        tx = tx.where(F.col("transaction_date") <= local_ts(hi))
    per_staff = tx.groupBy("staff_id").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.sum("total_amount").cast(SUM_MONEY).alias("total_revenue"),
    )
    out = db.staff.select("staff_id", full_name().alias("staff_name")).join(
        per_staff, "staff_id", "left"
    ).select(
        "staff_id", "staff_name",
        F.coalesce("total_transactions", F.lit(0).cast("long")).alias("total_transactions"),
        F.coalesce("total_revenue", zero_money()).alias("total_revenue"),
    )
    return small_position(out, [F.col("total_revenue").desc(), F.col("staff_id")], "rank")


def customer_balances(db: Tables) -> DataFrame:
    """Per customer with any transaction: summed balance, latest date, count.

    Transactions are aggregated per customer first, then joined to customers,
    which drops transactions of unknown customers.
    """
    per_customer = db.shop_transactions.groupBy("customer_id").agg(
        F.sum("remaining_balance").cast(SUM_MONEY).alias("total_outstanding"),
        F.max("transaction_date").alias("last_transaction_date"),
        F.count(F.lit(1)).alias("transaction_count"),
    )
    return db.customers.select("customer_id", full_name().alias("customer_name")).join(
        per_customer, "customer_id"
    ).select("customer_id", "customer_name", "total_outstanding", "last_transaction_date",
             "transaction_count")


def debtor_report(db: Tables) -> DataFrame:
    """Customers who still owe money, largest first, with the grand total.

    Positions are assigned with a distributed range numbering, and the grand
    total is a one-row global aggregate crossed onto every row.
    """
    owing = customer_balances(db).where(F.col("total_outstanding") > 0)
    ranked = global_position(
        owing, [F.col("total_outstanding").desc(), F.col("customer_id")], "position"
    ).withColumn("position", F.col("position").cast("int"))
    total = ranked.agg(F.sum("total_outstanding").cast(SUM_MONEY).alias("grand_total"))
    return ranked.crossJoin(F.broadcast(total)).select(
        "customer_id", "customer_name", "total_outstanding", "last_transaction_date",
        "transaction_count", "position", "grand_total",
    )


def inventory_valuation(db: Tables) -> DataFrame:
    """Stock value of every product of a known type, largest first.

    ``stock_value`` is NULL for a NULL price and such rows sort last; low
    stock means below 5 units. The product table is catalog-sized.
    """
    p = db.product.select(
        "product_id", "brand", product_type_name().alias("type_name"), "stock_quantity",
        "price",
        (F.col("stock_quantity").cast("decimal(10,0)") * F.col("price")).cast(SUM_PRICE)
        .alias("stock_value"),
        (F.col("stock_quantity") < REPORT_LOW_STOCK).alias("low_stock"),
    ).where(F.col("type_name").isNotNull())
    return small_position(p, [F.col("stock_value").desc_nulls_last(), F.col("product_id")])


def inventory_totals(db: Tables) -> DataFrame:
    """Total stock value, total units and number of products, in one row."""
    p = db.product
    return p.agg(
        F.coalesce(F.sum(F.col("stock_quantity").cast("decimal(10,0)") * F.col("price")),
                   F.lit(0)).cast(SUM_PRICE).alias("total_value"),
        F.coalesce(F.sum(F.col("stock_quantity").cast("long")), F.lit(0)).cast("long")
        .alias("total_units"),
        F.count(F.lit(1)).alias("product_count"),
    )


def dashboard_kpis(db: Tables, as_of: dt.datetime) -> DataFrame:
    """The eight home-page figures for the day of ``as_of``, in one row.

    One global aggregate per table, each with conditional sums, crossed into
    a single row; no fact rows move.
    """
    day0 = dt.datetime.combine(as_of.date(), dt.time())
    day1 = day0 + dt.timedelta(days=1)

    def on_day(c):
        return (F.col(c) >= local_ts(day0)) & (F.col(c) < local_ts(day1))

    heads = (
        db.staff.agg(F.count(F.lit(1)).alias("staff_count"))
        .crossJoin(db.customers.agg(F.count(F.lit(1)).alias("customer_count")))
        .crossJoin(db.product.agg(
            F.count(F.lit(1)).alias("product_count"),
            F.count_if(F.col("stock_quantity") < REPORT_LOW_STOCK).alias("low_stock_count"),
        ))
    )
    pay = db.period("payment", day0, day0).where(on_day("payment_date")).agg(
        money_sum("amount_paid").alias("today_payments"))
    tx = db.shop_transactions.agg(
        F.count_if(on_day("transaction_date")).alias("today_transactions"),
        money_sum(F.when(on_day("transaction_date"), F.col("total_amount"))).alias("today_revenue"),
        money_sum(F.when(F.col("remaining_balance") > 0, F.col("remaining_balance")))
        .alias("pending_total"),
    )
    return heads.crossJoin(pay).crossJoin(tx).select(
        "staff_count", "customer_count", "product_count", "low_stock_count", "today_payments",
        F.col("today_transactions").cast("long").alias("today_transactions"),
        "today_revenue", "pending_total",
    )


def distinct_lines(db: Tables) -> DataFrame:
    """sale_item with identical repeated rows counted once.

    The lines are hash-partitioned by transaction once; the de-duplication
    and every later per-transaction aggregate or join reuse that
    partitioning instead of shuffling again. A transaction's lines are
    bounded by its basket, so no partition key is hot.
    """
    return db.sale_item.repartition("transaction_id").dropDuplicates()


def line_amounts(lines: DataFrame) -> DataFrame:
    """Lines with exact sub_total, tax_amount and line_total added."""
    return lines.withColumns({
        "sub_total": sub_total(),
        "tax_amount": tax_amount(),
        "line_total": line_total(),
    })


def invoice_details(db: Tables) -> DataFrame:
    """Every invoice with date, customer, summed line tax and subtotal, status.

    Lines are summed once per transaction before the join; repairs and sales
    without lines show 0. Cancelled and draft invoices stay.
    """
    sums = line_amounts(distinct_lines(db)).groupBy("transaction_id").agg(
        money_sum("tax_amount").alias("total_tax_amount"),
        money_sum("sub_total").alias("sub_total"),
    )
    inv = db.shop_transactions.where(F.col("invoice_id").isNotNull()).select(
        "transaction_id", "customer_id", "invoice_id", "invoice_number",
        F.col("transaction_date").alias("invoice_date"), "invoice_status", "is_e_invoice",
    )
    cust = db.customers.select("customer_id", full_name().alias("customer_name"), "national_id")
    return inv.join(cust, "customer_id").join(sums, "transaction_id", "left").select(
        "invoice_id", "invoice_number", "invoice_date", "customer_name", "national_id",
        F.coalesce("total_tax_amount", zero_money()).alias("total_tax_amount"),
        F.coalesce("sub_total", zero_money()).alias("sub_total"),
        "invoice_status", "is_e_invoice",
    )


def material_usage(db: Tables) -> DataFrame:
    """For every material, the number of product links that use it (rows, not products)."""
    counts = db.product_materials.groupBy("material_id").agg(
        F.count(F.lit(1)).alias("usage_count")
    )
    return db.materials.join(counts, "material_id", "left").select(
        "material_id", "material_name",
        F.coalesce("usage_count", F.lit(0).cast("long")).alias("usage_count"),
    )


# Jobs over a whole ledger folder. Dated reports take their date from the caller.

def daily_financial_summary_job(spark, source: str) -> DataFrame:
    return daily_financial_summary(load_db(spark, source))


def daily_report_job(spark, source: str, as_of: dt.datetime) -> DataFrame:
    """Every day of the month before ``as_of``, and its own day."""
    db = load_db(spark, source)
    start, end = previous_month(as_of)
    return daily_report(db, days_between(start, end))


def monthly_financial_report_job(spark, source: str) -> DataFrame:
    """Every month from the first ledger month to the close month."""
    db = load_db(spark, source)
    first, close = ledger_span(db)
    return monthly_financial_report(db, months_between(first.date(), close.date()))


def staff_performance_job(spark, source: str, as_of: dt.datetime) -> DataFrame:
    """Sales of the month before ``as_of``."""
    db = load_db(spark, source)
    start, end = previous_month(as_of)
    return staff_performance(db, start, end)


def customer_balances_job(spark, source: str) -> DataFrame:
    return customer_balances(load_db(spark, source))


def debtor_report_job(spark, source: str) -> DataFrame:
    return debtor_report(load_db(spark, source))


def inventory_valuation_job(spark, source: str) -> DataFrame:
    return inventory_valuation(load_db(spark, source))


def inventory_totals_job(spark, source: str) -> DataFrame:
    return inventory_totals(load_db(spark, source))


def dashboard_kpis_job(spark, source: str, as_of: dt.datetime) -> DataFrame:
    """The dashboard of the last business day before ``as_of``."""
    return dashboard_kpis(load_db(spark, source), as_of - dt.timedelta(hours=12))


def invoice_details_job(spark, source: str) -> DataFrame:
    return invoice_details(load_db(spark, source))


def material_usage_job(spark, source: str) -> DataFrame:
    return material_usage(load_db(spark, source))

