"""A posting run books checkouts and payments into one complete next ledger."""

from pyspark.sql import functions as F

from optiledger.plans import batch_jobs, ledger, reports
from optiledger.schema import STORED_TABLES
from optiledger.sources.snapshots import write_snapshot
from optiledger.sources.tables import load_db, table_path


def test_posting_run_pays_sales_of_the_same_run(spark, sf0001, tmp_path):
    db, source, target = load_db(spark, sf0001), str(tmp_path / "source"), str(tmp_path / "next")
    write_snapshot(db, source)
    # Twice the same basket and request, and a made-up payment for the first sale that the run opens.
    db.baskets.unionByName(db.baskets).write.parquet(table_path(source, "baskets"))
    top = db.shop_transactions.agg(F.max("transaction_id")).first()[0]
    one = db.payment_requests.where("transaction_id is not null").limit(1).withColumns(
        {"seq": F.lit(10**9).cast("long"), "transaction_id": F.lit(top + 1).cast("long"),
         "amount_paid": F.lit("0.05").cast("decimal(19,4)")})
    asked = db.payment_requests.unionByName(one)
    asked.unionByName(asked).write.parquet(table_path(source, "payment_requests"))

    def totals(df):
        return df.agg(F.sum("total_revenue"), F.sum("cash_collected")).first()

    before = totals(reports.daily_financial_summary(db))
    after = totals(batch_jobs.posting_run_job(spark, source, target))
    sold = spark.read.parquet(f"{target}/baskets").where("accepted").agg(F.sum("total_amount")).first()[0]
    paid = spark.read.parquet(f"{target}/payments")
    assert paid.where(F.col("seq") == 10**9).count() == 1
    assert sold > 0 and after[0] - before[0] == sold
    assert after[1] - before[1] == paid.agg(F.sum("amount_paid")).first()[0]

    stored = load_db(spark, target)
    assert all(stored[name].count() > 0 for name in STORED_TABLES)
    first = stored.shop_transactions.where(F.col("transaction_id") == top + 1).first()
    assert float(first.total_amount - first.remaining_balance) == 0.05
    assert ledger.transaction_lookup(stored, paid).count() > 0
