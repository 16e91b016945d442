"""Batch jobs that change tables: run an operator, persist, return its result.

Every job reads the tables under ``source``, applies one write operator to a
DataFrame of requests, and writes the changed tables, the operator's
decisions and the rejected requests into a fresh folder under the session's
shared checkpoint folder (or ``target``). Results that are whole tables are
read back from the written snapshot, so what a job returns is what it stored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.functions.calendar import ledger_close
from optiledger.functions.exprs import local_ts
from optiledger.plans import deletes, maintenance, quality, reports, writes
from optiledger.plans.feeds import json_feeds, write_feeds
from optiledger.sources.monthly import change_ledger, read_ledger
from optiledger.sources.snapshots import (
    read_snapshot_table, write_frames, write_snapshot,
)
from optiledger.schema import STORED_TABLES
from optiledger.sources.storage import cut_lineage, new_folder
from optiledger.sources.tables import Tables, load_db

# The shop's retention policy: months of transactions kept.
RETENTION_MONTHS = 24


def _persist(db: Tables, tables: list[str], side: dict[str, DataFrame], target: str | None,
             purpose: str) -> str:
    folder = target or new_folder(db.spark, purpose)
    write_snapshot(db, folder, tables)
    write_frames(side, folder)
    return folder


def _side(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}")


# Snapshot and feeds ---------------------------------------------------------

def write_snapshot_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Copy every stored table into a new snapshot folder; rows written per table."""
    db = load_db(spark, source)
    return write_snapshot(db, target or new_folder(spark, "snapshot"))


def export_json_feeds_job(spark: SparkSession, source: str,
                          target: str | None = None) -> DataFrame:
    """Write the three form feeds as JSON lines folders and return their elements."""
    db = load_db(spark, source)
    write_feeds(db, target or new_folder(spark, "feeds"))
    return json_feeds(db)


# Sales, stock and payments (requests come from the request tables) ----------

def open_sales_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    db = load_db(spark, source)
    res = writes.open_sales(db, db.baskets)
    folder = _persist(res.db, ["shop_transactions"],
                      {"opened": res.output, "rejected": res.rejected}, target, "open-sales")
    return _side(spark, folder, "opened")


def apply_stock_deltas_job(spark: SparkSession, source: str,
                           target: str | None = None) -> DataFrame:
    db = load_db(spark, source)
    res = writes.apply_stock_deltas(db, writes.stock_changes(db, db.baskets))
    folder = _persist(res.db, ["product"], {"decisions": res.output, "rejected": res.rejected},
                      target, "stock")
    return _side(spark, folder, "decisions")


def checkout_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    db = load_db(spark, source)
    res = writes.checkout(db, db.baskets)
    folder = _persist(res.db, ["shop_transactions", "sale_item", "product"],
                      {"baskets": res.output, "rejected": res.rejected}, target, "checkout")
    return _side(spark, folder, "baskets")


def apply_payments_job(spark: SparkSession, source: str) -> DataFrame:
    """Payment decisions only; nothing is written (see record_payments_job)."""
    db = load_db(spark, source)
    return writes.apply_payments(db, db.payment_requests).output.select(
        "seq", "transaction_id", "amount_paid", "accepted", "balance_after")


def record_payments_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    db = load_db(spark, source)
    res = writes.record_payments(db, db.payment_requests)
    folder = _persist(res.db, ["payment", "shop_transactions"],
                      {"recorded": res.output, "rejected": res.rejected}, target, "payments")
    return _side(spark, folder, "recorded").orderBy("seq")


def posting_run_job(spark: SparkSession, source: str, target: str | None = None) -> DataFrame:
    """Book all waiting checkouts, then all waiting payments; the next ledger by day.

    Payments are decided against the ledger that already holds the new sales,
    so they may pay them. Writes a complete snapshot of all stored tables, from
    which any other job can start, the decisions and the rejected requests.
    """
    db = load_db(spark, source)
    booked = writes.checkout(db, db.baskets)
    opened = cut_lineage(booked.added["shop_transactions"])
    ledger = booked.db.replace(shop_transactions=db.shop_transactions.unionByName(opened))
    paid = writes.record_payments(ledger, db.payment_requests)
    folder = _persist(paid.db, list(STORED_TABLES), {
        "baskets": booked.output, "rejected_baskets": booked.rejected,
        "payments": paid.output, "rejected_payments": paid.rejected}, target, "posting")
    return reports.daily_financial_summary(load_db(spark, folder))


def assign_ids_job(spark: SparkSession, source: str) -> DataFrame:
    """Transaction ids that the distinct baskets would receive, in seq order."""
    db = load_db(spark, source)
    from optiledger.operators.ids import assign_ids

    rows = writes.distinct_requests(db.baskets).select("seq")
    return assign_ids(rows, [F.col("seq")], db.shop_transactions, "transaction_id", "new_id")


# Request-driven jobs: the caller supplies the requests ----------------------

def price_sale_items_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = writes.price_sale_items(db, requests)
    folder = target or new_folder(spark, "price")
    write_frames({"priced": res.output, "rejected": res.rejected}, folder)
    return _side(spark, folder, "priced").drop("seq")


def merge_sale_items_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    priced = writes.price_sale_items(db, requests).output
    res = writes.merge_sale_items(db, priced)
    folder = _persist(res.db, ["sale_item"], {}, target, "merge-lines")
    return read_snapshot_table(spark, folder, "sale_item")


def accumulate_totals_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    priced = writes.price_sale_items(db, requests).output
    res = writes.accumulate_totals(db, priced)
    folder = _persist(res.db, ["shop_transactions"], {}, target, "totals")
    return read_snapshot_table(spark, folder, "shop_transactions").select(
        "transaction_id", "customer_id", "staff_id", "transaction_date", "total_amount",
        "remaining_balance", "transaction_type_id")


def create_repairs_job(spark, source, requests: DataFrame, as_of: dt.datetime | None = None,
                       target=None) -> DataFrame:
    db = load_db(spark, source)
    res = writes.create_repairs(db, requests, as_of or ledger_close(db))
    folder = _persist(res.db, ["shop_transactions"],
                      {"repairs": res.output, "rejected": res.rejected}, target, "repairs")
    return _side(spark, folder, "repairs")


def add_products_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.add_products(db, requests)
    folder = _persist(res.db, ["product", "product_spec", "product_materials"],
                      {"added": res.output, "rejected": res.rejected}, target, "add-products")
    return _side(spark, folder, "added")


def update_products_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.update_products(db, requests)
    folder = _persist(res.db, ["product", "product_spec", "product_materials"],
                      {"rejected": res.rejected}, target, "update-products")
    return read_snapshot_table(spark, folder, "product")


def upsert_product_materials_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.upsert_product_materials(db, requests)
    folder = _persist(res.db, ["product_materials"], {}, target, "links")
    return read_snapshot_table(spark, folder, "product_materials").select(
        "product_id", "material_id", "component_part")


def replace_product_materials_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.replace_product_materials(db, requests)
    folder = _persist(res.db, ["product_materials"], {"rejected": res.rejected}, target,
                      "replace-links")
    return read_snapshot_table(spark, folder, "product_materials").select(
        "product_id", "material_id", "component_part")


def upsert_customers_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.upsert_customers(db, requests)
    folder = _persist(res.db, ["customers"], {"rejected": res.rejected}, target, "customers")
    return read_snapshot_table(spark, folder, "customers")


def upsert_staff_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.upsert_staff(db, requests)
    folder = _persist(res.db, ["staff"], {"rejected": res.rejected}, target, "staff")
    return read_snapshot_table(spark, folder, "staff")


def create_staff_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    """Add new members; returns those accepted, with the ``seq`` of their request."""
    db = load_db(spark, source)
    res = maintenance.upsert_staff(db, requests.withColumn("staff_id", F.lit(None).cast("long")))
    folder = _persist(res.db, ["staff"], {"created": res.added["staff"], "rejected": res.rejected}, target, "new-staff")
    return _side(spark, folder, "created")


def upsert_materials_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.upsert_materials(db, requests)
    folder = _persist(res.db, ["materials"], {"rejected": res.rejected}, target, "materials")
    return read_snapshot_table(spark, folder, "materials")


def insert_if_absent_job(spark, source, offered: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    staff, _ = maintenance.insert_if_absent(
        db.staff, offered.withColumns({"has_credentials": F.lit(False),
                                       "last_login_date": F.lit(None).cast("timestamp_ntz")}),
        "email", "staff_id")
    folder = _persist(db.replace(staff=staff), ["staff"], {}, target, "staff-load")
    return read_snapshot_table(spark, folder, "staff")


def add_prescriptions_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.add_prescriptions(db, requests)
    folder = _persist(res.db, ["prescription"], {"decisions": res.output,
                                                 "rejected": res.rejected}, target, "rx-add")
    return _side(spark, folder, "decisions")


def amend_prescriptions_job(spark, source, requests: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = maintenance.amend_prescriptions(db, requests)
    folder = _persist(res.db, ["prescription"], {"rejected": res.rejected}, target, "rx-amend")
    return read_snapshot_table(spark, folder, "prescription")


def apply_defaults_job(spark, source, rows: DataFrame, table: str = "sale_item",
                       as_of: dt.datetime | None = None) -> DataFrame:
    db = load_db(spark, source)
    return maintenance.apply_defaults(rows, table, as_of or ledger_close(db))


# Deletes ---------------------------------------------------------------------

def _delete_report(db: Tables, res: deletes.DeleteResult, tables: list[str], target,
                   purpose: str, key: str) -> DataFrame:
    folder = _persist(res.db, tables, {"blocked": res.blocked, "unknown": res.unknown},
                      target, purpose)
    after = res.db.replace(**{t: read_snapshot_table(db.spark, folder, t) for t in tables})
    return deletes.table_changes(db, after, tables)


def delete_transactions_job(spark, source, keys: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = deletes.delete_transactions(db, keys)
    return _delete_report(db, res, deletes.LEDGER, target, "delete-tx", "transaction_id")


def delete_customer_history_job(spark, source, customers: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = deletes.delete_customer_history(db, customers)
    return _delete_report(db, res, deletes.LEDGER, target, "delete-history", "transaction_id")


def purge_transactions_job(spark, source, as_of: dt.datetime, months_to_keep: int = RETENTION_MONTHS,
                           target=None) -> DataFrame:
    """Apply the retention policy as of a given moment.

    The moment never comes from the data: one row dated far ahead would move
    the cutoff past the whole ledger.
    """
    db = load_db(spark, source)
    res = deletes.purge_transactions(db, months_to_keep, as_of)
    return _delete_report(db, res, deletes.LEDGER, target, "purge", "transaction_id")


def roll_ledger_job(spark, source, ledger_folder: str, as_of: dt.datetime, months_to_keep: int = RETENTION_MONTHS,
                    target=None) -> DataFrame:
    """Retire old transactions and book the waiting checkouts in a ledger stored by month.

    ``ledger_folder`` holds the manifest of the ledger; all other tables come
    from ``source``. New data is written only for the months that change. The
    next manifest, the lowered stock and the rejected baskets and lines go to
    ``target``, from which the next run can start.
    """
    ledger = read_ledger(spark, ledger_folder)
    cutoff = deletes.retention_cutoff(months_to_keep, as_of)
    old = {m for m in ledger.months("shop_transactions") if m is not None and m <= f"{cutoff:%Y-%m}"}
    retired = ledger.rows("shop_transactions", old).where(F.col("transaction_date") < local_ts(cutoff))
    db = ledger.tables(load_db(spark, source))
    booked = writes.checkout(db, db.baskets)
    folder = target or new_folder(spark, "ledger")
    _, report = change_ledger(ledger, folder, retired, booked.added)
    write_snapshot(booked.db, folder, ["product"])
    write_frames({"rejected": booked.rejected}, folder)
    return report


def delete_customers_job(spark, source, keys: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = deletes.delete_customers(db, keys)
    tables = ["customers", "prescription", "shop_transactions", "sale_item", "payment"]
    return _delete_report(db, res, tables, target, "delete-customers", "customer_id")


def delete_products_job(spark, source, keys: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = deletes.delete_products(db, keys)
    return _delete_report(db, res, ["product", "product_materials"], target, "delete-products",
                          "product_id")


def delete_staff_job(spark, source, keys: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = deletes.delete_staff(db, keys)
    _persist(res.db, ["staff"], {"blocked": res.blocked}, target, "delete-staff")
    return deletes.key_outcomes(res, "staff_id")


def delete_prescriptions_job(spark, source, keys: DataFrame, target=None) -> DataFrame:
    db = load_db(spark, source)
    res = deletes.delete_prescriptions(db, keys)
    _persist(res.db, ["prescription"], {"blocked": res.blocked}, target, "delete-rx")
    return deletes.key_outcomes(res, "prescription_id")


def delete_materials_job(spark, source, target=None) -> DataFrame:
    """Try to delete every material; used ones stay and report their link count."""
    db = load_db(spark, source)
    res, report = deletes.delete_materials(db, db.materials.select("material_id"))
    _persist(res.db, ["materials"], {"blocked": res.blocked}, target, "delete-materials")
    return report


# Audit -------------------------------------------------------------------------

def nightly_quality_audit_job(spark, source, target=None) -> DataFrame:
    """Run the four checks, write violations, quarantined rows and a clean snapshot."""
    db = load_db(spark, source)
    checks = quality.audit(db)
    folder = target or new_folder(spark, "audit")
    write_frames({f"violations/{name}": df for name, df in checks.items()}, folder)
    stored = {n: spark.read.parquet(f"{folder}/violations/{n}") for n in checks}
    clean, bad = quality.quarantine(db)
    write_frames({f"quarantine/{t}": df for t, df in bad.items()}, folder)
    write_snapshot(db.replace(**clean), f"{folder}/clean")
    return quality.audit_summary(stored)


def clean_snapshot_job(spark, source, target=None) -> DataFrame:
    """Write a snapshot that passes all checks, and the removed rows with their reasons; rows per table."""
    db = load_db(spark, source)
    folder = target or new_folder(spark, "clean")
    clean, removed = quality.clean_tables(db)
    write_snapshot(db.replace(**clean), folder)
    write_frames({f"removed/{t}": df for t, df in removed.items()}, folder)
    return quality.clean_report(db, {t: spark.read.parquet(f"{folder}/removed/{t}") for t in removed}, clean)
