"""Customer accounts over time: statements with running balances, and aged debts.

Both are worked out from charges and payments alone; the stored balances only
show today's state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from optiledger.functions.exprs import code_name, zero_money
from optiledger.operators.ordering import running_totals
from optiledger.schema import MONEY, SUM_MONEY, TRANSACTION_TYPES
from optiledger.sources.tables import Tables, load_db


def customer_statements(db: Tables) -> DataFrame:
    """Every charge and payment of each customer in order of time, with the balance after it.

    Transactions add their total and payments take off their amount, on the
    account of the transaction's customer. Entries without a date come first;
    at the same time charges come before payments. Unknown customers get no
    statement. The balance may be negative.
    """
    tx = db.shop_transactions.join(db.customers.select("customer_id"), "customer_id", "left_semi")
    charges = tx.select(
        "customer_id", F.col("transaction_date").alias("entry_date"),
        F.coalesce(code_name("transaction_type_id", TRANSACTION_TYPES), F.lit("OTHER")).alias("entry_kind"),
        "transaction_id", F.lit(None).cast("long").alias("payment_id"), F.col("total_amount").alias("amount"))
    payments = db.payment.join(tx.select("transaction_id", "customer_id"), "transaction_id").select(
        "customer_id", F.col("payment_date").alias("entry_date"), F.lit("PAYMENT").alias("entry_kind"),
        "transaction_id", "payment_id", (-F.col("amount_paid")).cast(MONEY).alias("amount"))
    order = [F.col("entry_date").asc_nulls_first(), F.col("payment_id").isNotNull(),
             F.coalesce("payment_id", "transaction_id")]
    return running_totals(charges.unionByName(payments), "customer_id", order, "amount",
                          "entry_no", "running_balance").select(
        "customer_id", "entry_no", "entry_date", "entry_kind", "transaction_id", "payment_id", "amount",
        F.col("running_balance").cast(SUM_MONEY).alias("running_balance"))


# First day of each age band of a debt, and the band's column.
AGE_BANDS = {0: "days_0_30", 31: "days_31_60", 61: "days_61_90", 91: "days_over_90"}


def _month_number(day: Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def receivables_aging(db: Tables, first: dt.date, last: dt.date) -> DataFrame:
    """What was owed at each month end from ``first`` to ``last``, split by the age of the debt.

    A transaction's open amount changes only in months with a payment, and
    its age band only three times. So each transaction yields a few spans of
    months with one amount and one band, whose starts and ends are summed per
    month; a running sum over the months then gives the report. No transaction
    is repeated for every month that it stays open.

    Payments without a date count from the start. Transactions without a date
    never count, and overpaid ones do not offset others.
    """
    start, stop = first.year * 12 + first.month - 1, last.year * 12 + last.month
    charges = db.shop_transactions.select(
        "transaction_id", F.to_date("transaction_date").alias("day"), F.lit(None).cast("int").alias("month"),
        F.col("total_amount").alias("change"))
    payments = db.payment.select(
        "transaction_id", F.lit(None).cast("date").alias("day"), _month_number(F.col("payment_date")).alias("month"),
        (-F.col("amount_paid")).cast(MONEY).alias("change"))
    whole = Window.partitionBy("transaction_id")
    by_month = whole.orderBy("month")
    opened = _month_number(F.col("day"))
    owed = (
        charges.unionByName(payments).withColumn("day", F.max("day").over(whole)).where("day is not null")
        .groupBy("transaction_id", "day", F.greatest(opened, F.col("month")).alias("month"))
        .agg(F.sum("change").alias("change"))
        .select("day", "month", F.sum("change").over(by_month).cast(SUM_MONEY).alias("owed"),
                F.coalesce(F.lead("month").over(by_month), F.lit(stop)).alias("until"))
        .where("owed > 0")
    )
    starts = [_month_number(F.date_add("day", age)) for age in AGE_BANDS] + [F.lit(stop)]
    spans = F.array(*[
        F.struct(F.lit(name).alias("band"), F.greatest("month", a, F.lit(start)).alias("enters"),
                 F.least("until", b, F.lit(stop)).alias("leaves"))
        for name, a, b in zip(AGE_BANDS.values(), starts, starts[1:])])
    spans = owed.select("owed", F.inline(spans)).where("enters < leaves")
    changes = spans.select("band", "owed", F.inline(F.array(
        F.struct(F.col("enters").alias("month"), F.lit(1).alias("sign")),
        F.struct(F.col("leaves").alias("month"), F.lit(-1).alias("sign")))))
    signed = F.col("owed") * F.col("sign")
    changes = changes.groupBy("month").agg(
        F.sum("sign").alias("open_transactions"), F.sum(signed).alias("open_amount"),
        *[F.sum(F.when(F.col("band") == name, signed)).alias(name) for name in AGE_BANDS.values()])
    months = db.spark.range(start, stop).select(F.col("id").cast("int").alias("month"))
    # One row per month of the report from here on.
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    amounts = ["open_amount", *AGE_BANDS.values()]
    return months.join(changes, "month", "left").select(
        F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
        .alias("month_end"),
        F.coalesce(F.sum("open_transactions").over(so_far), F.lit(0)).cast("long").alias("open_transactions"),
        *[F.coalesce(F.sum(c).over(so_far).cast(SUM_MONEY), zero_money()).alias(c) for c in amounts])


def customer_statements_job(spark, source: str) -> DataFrame:
    return customer_statements(load_db(spark, source))


def receivables_aging_job(spark, source: str, first: dt.date, last: dt.date) -> DataFrame:
    return receivables_aging(load_db(spark, source), first, last)
