"""Physical plans: filters reach the scan, only needed columns are read, no Python in reports."""

import datetime as dt

from optiledger.plans import ledger, reports
from optiledger.sources.tables import load_db


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_filters_and_pruning_reach_the_parquet_scan(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    db = load_db(spark, sf001)
    p = plan(reports.staff_performance(db, dt.date(2024, 12, 1), dt.date(2025, 1, 1)))
    assert "EqualTo(transaction_type_id,1)" in p
    assert "GreaterThanOrEqual(transaction_date,2024-12-01T00:00)" in p
    assert "LessThanOrEqual(transaction_date,2025-01-01T00:00)" in p
    assert "repair_description" not in p


def test_reports_stay_on_the_jvm(spark, sf001):
    db = load_db(spark, sf001)
    for df in (reports.daily_financial_summary(db), reports.invoice_details(db),
               ledger.transaction_totals(db), ledger.recent_transactions(db)):
        p = plan(df)
        assert "Python" not in p and "ArrowEvalPython" not in p


def test_recent_transactions_limits_rows_before_the_shuffle(spark, sf001):
    db = load_db(spark, sf001)
    assert "WindowGroupLimit" in plan(ledger.recent_transactions(db))
