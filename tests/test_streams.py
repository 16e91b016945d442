"""Streams equal their batch twins, also when input arrives in parts with a restart."""

import datetime as dt
import os
import shutil
import tempfile
from decimal import Decimal as D

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from optiledger.plans import reports, writes
from optiledger.sources.tables import load_db
from optiledger.streaming import jobs
from optiledger.streaming.admission import append_to_log, logged_rows


def _copy_split(src, dst, name, parts, shuffled=False):
    """Copy a table into a folder of part files, in stored or in random row order."""
    table = pq.read_table(os.path.join(src, f"{name}.parquet"))
    if shuffled:
        table = table.take(np.random.default_rng(5).permutation(table.num_rows))
    os.makedirs(os.path.join(dst, f"{name}.parquet"))
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        p = os.path.join(dst, f"{name}.parquet", f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), p)
        paths.append(p)
    return paths


def test_stream_balances_equals_batch(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-test-")
    got = jobs.stream_balances(spark, sf0001, work)
    db = load_db(spark, sf0001)
    expected = writes.apply_payments(db, db.payment_requests).output.select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_stream_stock_survives_restarts_and_mixed_up_arrival(spark, sf0001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    shutil.copy(os.path.join(sf0001, "product.parquet"), src)
    parts = _copy_split(sf0001, tempfile.mkdtemp(prefix="stream-hold-"), "baskets", 3, shuffled=True)
    os.makedirs(os.path.join(src, "baskets.parquet"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    # the first run sees one file, the second one the others, each in its own micro-batch
    for arrived in (parts[:1], parts[1:]):
        for part in arrived:
            shutil.copy(part, os.path.join(src, "baskets.parquet"))
        got = jobs.stream_stock(spark, src, work, files_per_batch=1)
    db = load_db(spark, sf0001)
    expected = writes.apply_stock_deltas(db, writes.stock_changes(db, db.baskets)).output
    assert sorted(map(tuple, got.select(*expected.columns).collect())) == \
        sorted(map(tuple, expected.collect()))


def test_stream_daily_totals_equals_batch_sums(spark, sf0001):
    work = tempfile.mkdtemp(prefix="stream-daily-")
    got = jobs.stream_daily_totals(spark, sf0001, work)
    db = load_db(spark, sf0001)
    tx = db.shop_transactions.where(F.col("transaction_date").isNotNull()).groupBy(
        F.to_date("transaction_date").alias("report_date")).agg(
        F.sum("total_amount").alias("r"), F.count(F.lit(1)).alias("n"))
    joined = got.join(tx, "report_date", "left").where(
        (F.coalesce("r", F.lit(0)) != F.col("revenue"))
        | (F.coalesce("n", F.lit(0)) != F.col("transaction_count")))
    assert joined.count() == 0
    pay = db.payment.where(F.col("payment_date").isNotNull()).groupBy(
        F.to_date("payment_date").alias("report_date")).agg(F.sum("amount_paid").alias("c"))
    assert got.join(pay, "report_date", "left").where(
        F.coalesce("c", F.lit(0)) != F.col("collections")).count() == 0
    summary = reports.daily_financial_summary(db).where(F.col("report_date").isNotNull())
    assert got.count() >= summary.count()


def test_stream_balances_survives_restarts_late_replays_and_mixed_up_arrival(spark, sf0001):
    src = tempfile.mkdtemp(prefix="stream-src-")
    shutil.copy(os.path.join(sf0001, "shop_transactions.parquet"), src)
    parts = _copy_split(sf0001, tempfile.mkdtemp(prefix="stream-hold-"), "payment_requests", 3,
                        shuffled=True)
    os.makedirs(os.path.join(src, "payment_requests.parquet"))
    work = tempfile.mkdtemp(prefix="stream-work-")
    names = [os.path.basename(p) for p in parts]
    # the last file repeats the first part, so all of its requests arrive again late
    for part, name in [*zip(parts, names), (parts[0], "replay-" + names[0])]:
        shutil.copy(part, os.path.join(src, "payment_requests.parquet", name))
        got = jobs.stream_balances(spark, src, work)
    db = load_db(spark, sf0001)
    expected = writes.apply_payments(db, db.payment_requests).output.select(*got.columns)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def test_payments_on_sales_opened_after_the_first_start(spark):
    src = tempfile.mkdtemp(prefix="stream-src-")
    work = tempfile.mkdtemp(prefix="stream-work-")

    def arrive(table, rows, columns):
        frame = spark.createDataFrame(rows, columns)
        writes.conform(frame, table).write.mode("append").parquet(f"{src}/{table}.parquet")

    request = "seq long, transaction_id long, amount_paid decimal(19,4), requested_at timestamp_ntz"
    sale = "transaction_id long, remaining_balance decimal(19,4)"
    now = dt.datetime(2024, 12, 1)
    arrive("shop_transactions", [(1, D(50))], sale)
    arrive("payment_requests", [(2, 1, D(30), now), (3, 2, D(95), now)], request)
    first = {r.seq: (r.accepted, r.balance_after) for r in jobs.stream_balances(spark, src, work).collect()}
    assert first == {2: (True, D(20)), 3: (False, None)}
    # sale 2 opens; a late request with a lower number takes the amount that request 2 had
    arrive("shop_transactions", [(2, D(100))], sale)
    arrive("payment_requests", [(4, 2, D(10), now), (1, 1, D(40), now)], request)
    got = {r.seq: (r.accepted, r.balance_after) for r in jobs.stream_balances(spark, src, work).collect()}
    assert got == {1: (True, D(10)), 2: (False, D(10)), 3: (True, D(5)), 4: (False, D(5))}


def test_a_log_reads_only_the_buckets_of_the_wanted_keys(spark, tmp_path):
    log = str(tmp_path / "log")
    rows = spark.range(1000).select((F.col("id") % 200).alias("k"), F.col("id").alias("seq"))
    for batch in range(2):
        append_to_log(rows.where(F.col("seq") % 2 == batch), "k", f"{log}/batch={batch:012d}")
    found = logged_rows(spark, log, rows.schema, spark.createDataFrame([(7,), (999,)], "k long"), "k")
    assert sorted(r.seq for r in found.collect()) == [7, 207, 407, 607, 807]
    assert len(found.inputFiles()) > 4
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [bucket" in plan
    append_to_log(rows.limit(0), "k", str(tmp_path / "none" / "batch=000000000000"))
    assert logged_rows(spark, str(tmp_path / "none"), rows.schema, rows.select("k"), "k").count() == 0
