"""A ledger stored by month, and next versions of it that write only changed months.

The ledger tables lie in one folder per month: transactions and payments by
their own date, sale lines by that of their transaction. A manifest names where
each month lies and how many rows it holds. A change writes new folders for the
months it touches and a new manifest, which points to the old folders for all
others; nothing stored is altered, so earlier manifests stay readable. Rows
without a date have a month of their own, NULL.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from optiledger.schema import SCHEMAS
from optiledger.sources.snapshots import MONTH, MONTH_COLUMNS, SORT_COLUMNS, month_of, with_month, write_table
from optiledger.sources.storage import cut_lineage
from optiledger.sources.tables import Tables, table_path

LEDGER = ("shop_transactions", "sale_item", "payment")
MANIFEST = "manifest"
_NO_MONTH = "__HIVE_DEFAULT_PARTITION__"
_ENTRY = "table_name string, month string, root string, row_count long"


@dataclass(frozen=True)
class MonthFolder:
    """Where the rows of a table's month lie."""

    table: str
    month: str | None
    root: str
    rows: int

    @property
    def path(self) -> str:
        return f"{self.root}/{MONTH}={self.month or _NO_MONTH}"


class MonthlyLedger:
    """The ledger tables behind a manifest, read month by month."""

    def __init__(self, spark: SparkSession, folders: list[MonthFolder]):
        self.spark = spark
        self.folders = folders

    def months(self, table: str) -> dict[str | None, MonthFolder]:
        return {f.month: f for f in self.folders if f.table == table}

    def rows(self, table: str, months: set[str | None] | None = None) -> DataFrame:
        """A table with its month column; of the given months only, if any are given."""
        schema = T.StructType(SCHEMAS[table].fields + [T.StructField(MONTH, T.StringType())])
        roots: dict[str, list[str]] = {}
        for folder in self.folders:
            if folder.table == table and (months is None or folder.month in months):
                roots.setdefault(folder.root, []).append(folder.path)
        out = self.spark.createDataFrame([], schema)
        for root, paths in sorted(roots.items()):
            out = out.unionByName(self.spark.read.schema(schema).option("basePath", root).parquet(*paths))
        return out

    def tables(self, base: Tables) -> Tables:
        """``base`` with the ledger tables of this manifest."""
        return base.replace(**{t: self.rows(t).drop(MONTH) for t in LEDGER})

    def save(self, folder: str) -> None:
        """Write the manifest into a new folder."""
        entries = [(f.table, f.month, f.root, f.rows) for f in self.folders]
        self.spark.createDataFrame(entries, _ENTRY).coalesce(1).write.mode("errorifexists").parquet(f"{folder}/{MANIFEST}")


def read_ledger(spark: SparkSession, folder: str) -> MonthlyLedger:
    """The ledger whose manifest lies in ``folder``."""
    entries = spark.read.schema(_ENTRY).parquet(f"{folder}/{MANIFEST}").collect()
    return MonthlyLedger(spark, [MonthFolder(*e) for e in entries])


def _write(df: DataFrame, table: str, folder: str) -> list[MonthFolder]:
    root = table_path(folder, table)
    write_table(df, root, True, SORT_COLUMNS.get(table))
    schema = T.StructType(SCHEMAS[table].fields + [T.StructField(MONTH, T.StringType())])
    written = df.sparkSession.read.schema(schema).parquet(root).groupBy(MONTH).count().collect()
    return [MonthFolder(table, r[MONTH], root, r["count"]) for r in written]


def store_by_month(db: Tables, folder: str) -> MonthlyLedger:
    """Lay the ledger tables out by month in a new folder."""
    ledger = MonthlyLedger(db.spark, [f for t in LEDGER for f in _write(with_month(db, t), t, folder)])
    ledger.save(folder)
    return ledger


def _by_month(df: DataFrame) -> dict[str | None, int]:
    return {r[MONTH]: r["count"] for r in df.groupBy(MONTH).count().collect()}


def change_ledger(ledger: MonthlyLedger, folder: str, removed: DataFrame | None = None,
                  added: Mapping[str, DataFrame] | None = None) -> tuple[MonthlyLedger, DataFrame]:
    """Remove whole transactions and add rows, writing only the months that change.

    ``removed`` holds ``transaction_id``; their lines and payments go too.
    ``added`` holds new rows by table; added lines belong to added
    transactions. Returns the next ledger, whose manifest is saved in
    ``folder``, and what became of each month: ``table_name``, ``month`` (its
    first day), ``old_rows``, ``removed_rows``, ``added_rows`` and ``action``.
    """
    spark = ledger.spark
    removed = spark.createDataFrame([], "transaction_id long") if removed is None else removed
    removed = cut_lineage(removed.select("transaction_id").distinct())
    added = {t: cut_lineage(df.select(*SCHEMAS[t].names)) for t, df in (added or {}).items()}
    folders, report, touched = [], [], None
    for table in LEDGER:
        new = added.get(table, spark.createDataFrame([], SCHEMAS[table]))
        if table in MONTH_COLUMNS:
            new = new.withColumn(MONTH, month_of(MONTH_COLUMNS[table]))
        else:
            headers = added.get("shop_transactions", spark.createDataFrame([], SCHEMAS["shop_transactions"]))
            new = new.join(headers.select("transaction_id", month_of("transaction_date").alias(MONTH)), "transaction_id", "left")
        new = new.select(*SCHEMAS[table].names, MONTH)
        # Lines lie in the months of their transactions; payments may lie in any.
        gone = _by_month(ledger.rows(table, touched if table == "sale_item" else None).select("transaction_id", MONTH).join(
            removed, "transaction_id", "left_semi"))
        if table == "shop_transactions":
            touched = set(gone)
        more, stored = _by_month(new), ledger.months(table)
        changed = set(gone) | set(more)
        folders += [f for month, f in stored.items() if month not in changed]
        if changed:
            left = ledger.rows(table, changed).join(removed, "transaction_id", "left_anti")
            folders += _write(left.unionByName(new), table, folder)
        for month in sorted(set(stored) | set(more), key=str):
            old = stored[month].rows if month in stored else 0
            out, into = gone.get(month, 0), more.get(month, 0)
            action = "kept" if month not in changed else "written" if old - out + into else "dropped"
            report.append((table, month and f"{month}-01", old, out, into, action))
    following = MonthlyLedger(spark, folders)
    following.save(folder)
    columns = "table_name string, month string, old_rows long, removed_rows long, added_rows long, action string"
    return following, spark.createDataFrame(report, columns).withColumn("month", F.col("month").cast("date"))
