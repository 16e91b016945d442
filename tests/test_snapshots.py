"""Snapshots round-trip exactly, partition ledger facts by month and never overwrite input."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from optiledger.schema import STORED_TABLES, TABLES
from optiledger.sources.snapshots import read_snapshot_table, write_snapshot
from optiledger.sources.tables import SchemaMismatch, load_db, load_table, table_counts


def test_snapshot_reads_back_the_same_rows(spark, sf0001):
    db = load_db(spark, sf0001)
    target = os.path.join(tempfile.mkdtemp(prefix="snap-"), "snapshot")
    written = {r.table_name: r.rows_written for r in write_snapshot(db, target).collect()}
    assert set(written) == set(STORED_TABLES)
    for name in STORED_TABLES:
        before = db[name]
        after = read_snapshot_table(spark, target, name)
        assert written[name] == before.count()
        assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    for name in ("shop_transactions", "payment", "sale_item"):
        months = os.listdir(os.path.join(target, f"{name}.parquet"))
        assert any(m.startswith("month=2024-") for m in months)


def test_snapshot_never_overwrites_its_input(spark, sf0001):
    db = load_db(spark, sf0001)
    with pytest.raises(ValueError):
        write_snapshot(db, sf0001, ["staff"])


def test_table_counts_equal_parquet_row_counts(spark, sf0001):
    counts = {r.table_name: r.row_count for r in table_counts(spark, sf0001).collect()}
    for name in TABLES:
        assert counts[name] == pq.ParquetFile(os.path.join(sf0001, f"{name}.parquet")).metadata.num_rows


def test_a_column_missing_in_one_part_file_fails_the_read(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="badpart-")
    path = os.path.join(folder, "materials.parquet")
    good = load_table(spark, sf0001, "materials").repartition(3)
    good.write.parquet(path)
    assert load_table(spark, folder, "materials", check=True).count() == good.count()
    for part, change in enumerate([good.drop("description"),
                                   good.withColumn("material_id", F.col("material_id").cast("string"))]):
        folder = tempfile.mkdtemp(prefix="badpart-")
        path = os.path.join(folder, "materials.parquet")
        # made up for the test: the last part is written with another schema, in a folder with a blank and a colon
        good.withColumn("at", F.lit("a b:0")).write.partitionBy("at").parquet(path)
        change.coalesce(1).withColumn("at", F.lit("a b:1")).write.mode("append").partitionBy("at").parquet(path)
        with pytest.raises(SchemaMismatch, match=["missing column description", "material_id is string"][part]):
            load_table(spark, folder, "materials")


def test_a_changed_type_fails_the_read(spark):
    folder = tempfile.mkdtemp(prefix="badtable-")
    # made up for the test: a staff table whose salary is stored as text
    spark.createDataFrame([(1, "A", "B", "a@b", "100")],
                          "staff_id long, first_name string, last_name string, email string, "
                          "salary string").write.parquet(os.path.join(folder, "staff.parquet"))
    with pytest.raises(SchemaMismatch):
        load_table(spark, folder, "staff")
