"""Ledgers stored by month: only changed months are written, and date filters read only their months."""

import datetime as dt
import os
import tempfile

from optiledger.plans import ledger, writes
from optiledger.plans.batch_jobs import roll_ledger_job
from optiledger.sources.monthly import LEDGER, change_ledger, read_ledger, store_by_month
from optiledger.sources.tables import load_db

AS_OF = dt.datetime(2025, 1, 1)


def new_folder():
    return os.path.join(tempfile.mkdtemp(prefix="monthly-"), "ledger")


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_one_repair_writes_one_month(spark, sf0001):
    db = load_db(spark, sf0001)
    stored = store_by_month(db, new_folder())
    # made up for the test: one repair
    request = spark.createDataFrame([(1, 1, 1, "new hinge", 20.0)],
                                    "seq long, customer_id long, staff_id long, repair_description string, repair_cost double")
    booked = writes.create_repairs(db, request, dt.datetime(2024, 12, 30))
    folder = new_folder()
    following, report = change_ledger(stored, folder, added=booked.added)
    changed = report.where("action <> 'kept'").collect()
    assert [(r.table_name, r.month, r.removed_rows, r.added_rows) for r in changed] == [
        ("shop_transactions", dt.date(2024, 12, 1), 0, 1)]
    assert os.listdir(folder) != [] and {f for f in os.listdir(folder)} == {"manifest", "shop_transactions.parquet"}
    read = read_ledger(spark, folder).tables(db)
    assert same_rows(read.shop_transactions, booked.db.shop_transactions)
    assert same_rows(read.sale_item, db.sale_item) and same_rows(read.payment, db.payment)
