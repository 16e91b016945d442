"""Properties of the ledger operators on the stored tables."""

from pyspark.sql import functions as F

from optiledger.plans import reports, writes
from optiledger.sources.tables import load_db


def test_one_batch_equals_the_same_requests_split_in_two(spark, sf001):
    db = load_db(spark, sf001)
    req = db.payment_requests.dropDuplicates(["seq"])
    cut = req.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY seq)")).first()[0]
    whole = writes.apply_payments(db, req).output
    first = writes.apply_payments(db, req.where(F.col("seq") <= cut))
    second = writes.apply_payments(first.db, req.where(F.col("seq") > cut)).output
    cols = ["seq", "accepted", "balance_after"]
    split = first.output.select(*cols).unionByName(second.select(*cols))
    assert sorted(map(tuple, whole.select(*cols).collect())) == \
        sorted(map(tuple, split.collect()))


def test_paid_amount_grows_by_the_accepted_payments(spark, sf001):
    db = load_db(spark, sf001)
    res = writes.record_payments(db, db.payment_requests)
    before = db.shop_transactions.select(
        "transaction_id", (F.col("total_amount") - F.col("remaining_balance")).alias("p0"))
    after = res.db.shop_transactions.select(
        "transaction_id", (F.col("total_amount") - F.col("remaining_balance")).alias("p1"))
    added = res.output.groupBy("transaction_id").agg(F.sum("amount_paid").alias("a"))
    diff = before.join(after, "transaction_id").join(added, "transaction_id", "left").where(
        F.col("p1") - F.col("p0") != F.coalesce("a", F.lit(0)))
    assert diff.count() == 0


def test_stock_never_goes_below_zero(spark, sf001):
    db = load_db(spark, sf001)
    res = writes.apply_stock_deltas(db, writes.stock_changes(db, db.baskets))
    start = db.product.select("product_id", F.col("stock_quantity").alias("s0"))
    after = res.db.product.join(start, "product_id")
    assert after.where((F.col("s0") >= 0) & (F.col("stock_quantity") < 0)).count() == 0
    assert after.where(F.col("stock_quantity") > F.col("s0")).count() == 0


def test_monthly_figures_sum_the_daily_figures(spark, sf001):
    db = load_db(spark, sf001)
    daily = reports.daily_financial_summary(db).where(F.col("report_date").isNotNull())
    by_month = daily.groupBy(F.year("report_date").alias("y"), F.month("report_date").alias("m")) \
        .agg(F.sum("total_revenue").alias("r"), F.sum("cash_collected").alias("c"),
             F.sum("transaction_count").alias("n"))
    months = [(2021 + i // 12, i % 12 + 1) for i in range(48)]
    monthly = {r.period: (r.total_revenue, r.cash_inflow, r.transaction_count)
               for r in reports.monthly_financial_report(db, months).collect()}
    for r in by_month.collect():
        assert monthly[f"{r.y} - {r.m}"] == (r.r, r.c, r.n)
