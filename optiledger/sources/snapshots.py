"""Snapshots: a complete copy of the tables in a new folder.

A snapshot is a whole new folder and never touches its input; see
:mod:`optiledger.sources.monthly` for changes that write only some months. Ledger facts are partitioned
by month so that date-filtered reports prune whole folders; inside a month
they are sorted so that Parquet min/max statistics skip row groups on
customer, transaction and date filters.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from optiledger.schema import SCHEMAS, STORED_TABLES
from optiledger.sources.tables import MONTH, Tables, table_path

# Timestamp column that partitions each ledger fact table by month.
MONTH_COLUMNS = {"shop_transactions": "transaction_date", "payment": "payment_date"}
# Sort order inside each written file, for statistics-based skipping.
SORT_COLUMNS = {
    "shop_transactions": ["customer_id", "transaction_date", "transaction_id"],
    "payment": ["transaction_id", "payment_date"],
    "sale_item": ["transaction_id", "product_id"],
    "product": ["brand", "product_type_id"],
}


def month_of(c: str) -> Column:
    """The month of a timestamp as it names a partition: 2024-03."""
    return F.date_format(F.col(c), "yyyy-MM")


def with_month(db: Tables, name: str) -> DataFrame:
    """The table with its month partition column (NULL dates get a NULL month)."""
    df = db[name]
    if name in MONTH_COLUMNS:
        return df.withColumn(MONTH, month_of(MONTH_COLUMNS[name]))
    if name == "sale_item":
        months = db.shop_transactions.select(
            "transaction_id", month_of("transaction_date").alias(MONTH))
        return df.join(months, "transaction_id", "left").select(*df.columns, MONTH)
    return df


def _same_folder(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        return p.removeprefix("file:").rstrip("/")
    return norm(a) == norm(b)


def write_table(df: DataFrame, path: str, partition_by_month: bool,
                sort: list[str] | None = None) -> None:
    """Write one table into a new folder.

    Month-partitioned tables are rebalanced by month: adaptive execution
    sizes the write tasks to the advisory partition size, splitting a large
    month over several tasks and merging small ones, so files stay near that
    size at any data volume and each task writes few month folders.
    """
    if partition_by_month:
        keys = [MONTH] + (sort or [])
        df = df.hint("rebalance", MONTH).sortWithinPartitions(*keys)
        df.write.mode("errorifexists").partitionBy(MONTH).parquet(path)
    else:
        if sort:
            df = df.sortWithinPartitions(*sort)
        df.write.mode("errorifexists").parquet(path)


def write_snapshot(db: Tables, target: str, tables: Iterable[str] = STORED_TABLES) -> DataFrame:
    """Write the tables into the new folder ``target``; rows written per table.

    Refuses to write into the folder the tables were read from. Row counts
    are read back from the written files.
    """
    if db.source is not None and _same_folder(db.source, target):
        raise ValueError("a snapshot never overwrites its input folder")
    spark = db.spark
    names = list(tables)
    for name in names:
        partitioned = name in MONTH_COLUMNS or name == "sale_item"
        df = with_month(db, name) if partitioned else db[name]
        write_table(df, table_path(target, name), partitioned, SORT_COLUMNS.get(name))
    parts = [read_snapshot_table(spark, target, n).agg(F.count(F.lit(1)).alias("rows_written"))
             .select(F.lit(n).alias("table_name"), "rows_written") for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_snapshot_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table back from a snapshot, dropping the month partition column."""
    df = spark.read.parquet(table_path(folder, name))
    cols = [f.name for f in SCHEMAS[name].fields] if name in SCHEMAS else df.columns
    return df.select(*[F.col(c).cast(SCHEMAS[name][c].dataType) if name in SCHEMAS else F.col(c)
                       for c in cols])


def read_snapshot(spark: SparkSession, folder: str, base: Tables | None = None,
                  tables: Iterable[str] = STORED_TABLES) -> Tables:
    """A table bundle over a written snapshot (tables not written come from ``base``)."""
    frames = {n: read_snapshot_table(spark, folder, n) for n in tables}
    if base is not None:
        return base.replace(**frames)
    return Tables(spark, None, frames)


def write_frames(frames: dict[str, DataFrame], target: str) -> None:
    """Write side outputs (decisions, rejected requests, reports) as Parquet folders."""
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/{name}")
