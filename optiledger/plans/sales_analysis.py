"""Sales analysis: tax return, sales by year and brand, stock coverage, companion products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from optiledger.functions.exprs import local_ts, money_sum
from optiledger.plans.ledger import priced_sale_lines
from optiledger.plans.reports import distinct_lines, line_amounts
from optiledger.schema import SALE, SUM_MONEY
from optiledger.sources.tables import Tables, load_db


def _sales(db: Tables) -> DataFrame:
    return db.shop_transactions.where(F.col("transaction_type_id") == SALE)


def monthly_tax_report(db: Tables) -> DataFrame:
    """Net amount, tax and gross amount of all sale lines per month and tax rate.

    Sales with a cancelled invoice are left out; sales without an invoice
    count. Lines without a rate, and sales without a date, have rows of their own.
    """
    cancelled = F.upper(F.trim("invoice_status")) == "CANCELLED"
    sales = _sales(db).where(~F.coalesce(cancelled, F.lit(False))).select(
        "transaction_id", F.year("transaction_date").alias("year"), F.month("transaction_date").alias("month"))
    return line_amounts(distinct_lines(db).join(sales, "transaction_id")).groupBy("year", "month", "tax_rate").agg(
        F.count(F.lit(1)).alias("line_count"), money_sum("sub_total").alias("net_amount"),
        money_sum("tax_amount").alias("tax_amount"), money_sum("line_total").alias("gross_amount"))


def sales_rollup(db: Tables) -> DataFrame:
    """Sales, units and revenue by year, product type and brand, with subtotals and a grand total.

    ``level`` is 3 for a brand's row, 2 for a type, 1 for a year and 0 for
    everything. A sale of several brands counts once at each level: its first
    line per brand, type and sale is marked while the lines still lie together
    by transaction, so every level is a plain sum of marks.
    """
    sales = _sales(db).select("transaction_id", F.year("transaction_date").alias("year"))
    lines = priced_sale_lines(db).withColumn("brand", F.upper(F.trim("brand"))).join(sales, "transaction_id")
    w = Window.partitionBy("transaction_id").orderBy("type_name", "brand")
    first = F.row_number().over(w) == 1
    new_type = first | ~F.col("type_name").eqNullSafe(F.lag("type_name").over(w))
    new_brand = new_type | ~F.col("brand").eqNullSafe(F.lag("brand").over(w))
    finest = lines.select(
        "year", "type_name", "brand", "quantity", "line_total", first.cast("long").alias("sale"),
        new_type.cast("long").alias("type_sale"), new_brand.cast("long").alias("brand_sale"),
    ).groupBy("year", "type_name", "brand").agg(
        F.sum("sale").alias("sale"), F.sum("type_sale").alias("type_sale"), F.sum("brand_sale").alias("brand_sale"),
        F.sum("quantity").alias("units"), F.sum("line_total").cast(SUM_MONEY).alias("revenue"))
    # Spark numbers the levels by the columns that a subtotal leaves out: 0, 1, 3 and 7.
    totals = finest.rollup("year", "type_name", "brand").agg(
        F.grouping_id().alias("_left_out"), F.sum("sale").alias("_sale"), F.sum("type_sale").alias("_type_sale"),
        F.sum("brand_sale").alias("_brand_sale"), F.coalesce(F.sum("units"), F.lit(0)).cast("long").alias("units"),
        money_sum("revenue").alias("revenue"))
    left_out = F.col("_left_out")
    return totals.select(
        (3 - F.bit_count(left_out)).cast("int").alias("level"), "year", "type_name", "brand",
        F.when(left_out == 0, F.col("_brand_sale")).when(left_out == 1, F.col("_type_sale"))
        .otherwise(F.col("_sale")).alias("sales"), "units", "revenue")


def stock_coverage(db: Tables, as_of: dt.datetime, days: int = 90) -> DataFrame:
    """How many days each product's stock lasts at the pace of the last ``days`` days.

    ``days_left`` is NULL for products that did not sell; a negative stock
    counts as 0. Only lines of sales in the period are moved.
    """
    start = as_of - dt.timedelta(days=days)
    day = F.col("transaction_date")
    sales = db.period("shop_transactions", start, as_of).where(
        (F.col("transaction_type_id") == SALE) & (day >= local_ts(start)) & (day < local_ts(as_of)))
    sold = db.sale_item.join(sales.select("transaction_id"), "transaction_id", "left_semi").dropDuplicates().groupBy(
        "product_id").agg(F.sum("quantity").alias("units_sold"))
    units = F.coalesce("units_sold", F.lit(0))
    stock = F.greatest("stock_quantity", F.lit(0)).cast("double")
    return db.product.join(sold, "product_id", "left").select(
        "product_id", "brand", "product_type_id", "stock_quantity", units.alias("units_sold"),
        F.when(units > 0, stock * days / units).alias("days_left"))


def companion_products(db: Tables, k: int = 5) -> DataFrame:
    """For every product, the ``k`` others most often bought in the same sale.

    Pairs are made within a sale only, whose size a basket bounds, once per
    pair, and counted before they are listed for both products. ``lift``
    compares the sales holding both with what chance would give.
    """
    held = (
        db.sale_item.select("transaction_id", "product_id")
        .join(_sales(db).select("transaction_id"), "transaction_id", "left_semi")
        .join(db.product.select("product_id"), "product_id", "left_semi")
        .groupBy("transaction_id").agg(F.sort_array(F.collect_set("product_id")).alias("held")))
    one = F.explode("held").alias("product_id")
    in_sales = held.select(one).groupBy("product_id").agg(F.count(F.lit(1)).alias("in_sales"))
    pairs = held.where(F.size("held") > 1).select(one, "held").select(
        "product_id", F.explode("held").alias("companion_id")).where("product_id < companion_id")
    pairs = pairs.groupBy("product_id", "companion_id").agg(F.count(F.lit(1)).alias("sales_together"))
    both = pairs.unionByName(pairs.select(
        F.col("companion_id").alias("product_id"), F.col("product_id").alias("companion_id"), "sales_together"))
    w = Window.partitionBy("product_id").orderBy(F.desc("sales_together"), "companion_id")
    top = both.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    companions = in_sales.select(F.col("product_id").alias("companion_id"), F.col("in_sales").alias("companion_sales"))
    return (
        top.join(in_sales, "product_id").join(companions, "companion_id")
        .crossJoin(F.broadcast(held.agg(F.count(F.lit(1)).alias("all_sales"))))
        .select("product_id", "position", "companion_id", "sales_together",
                (F.col("sales_together") * F.col("all_sales") / (F.col("in_sales") * F.col("companion_sales")))
                .alias("lift")))


def monthly_tax_report_job(spark, source: str) -> DataFrame:
    return monthly_tax_report(load_db(spark, source))


def sales_rollup_job(spark, source: str) -> DataFrame:
    return sales_rollup(load_db(spark, source))


def stock_coverage_job(spark, source: str, as_of: dt.datetime) -> DataFrame:
    return stock_coverage(load_db(spark, source), as_of)


def companion_products_job(spark, source: str) -> DataFrame:
    return companion_products(load_db(spark, source))
