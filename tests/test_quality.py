"""Data-quality checks find injected faults and stay quiet on clean rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from optiledger.plans import quality
from optiledger.plans.writes import conform
from optiledger.schema import SCHEMAS
from optiledger.sources.tables import Tables, load_db


def test_injected_faults_are_found(spark):
    staff = spark.createDataFrame([
        # made up for the test: a malformed e-mail, a negative salary and a blank name
        (1, "Ayla", "Kaya", "ayla.example", D("-1"), "Manager", None, None,
         dt.date(2020, 1, 1), True, None),
        (2, " ", "Oz", "c@x.example", D("1"), None, None, "0123456789012345",
         dt.date(2020, 1, 1), False, None),
        (3, "Cem", "Oz", "C@X.EXAMPLE", D("1"), None, None, None, dt.date(2020, 1, 1), False,
         None),
    ], SCHEMAS["staff"])
    rx = spark.createDataFrame([
        (1, dt.date(2024, 1, 1), None, 1, 9, D("25.00"), None, 181, None, None, None),
    ], SCHEMAS["prescription"])
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    empty.update(staff=staff, prescription=rx)
    db = Tables(spark, None, empty)
    fields = {(r.row_key, r.column_name, r.rule) for r in quality.check_fields(db).collect()}
    assert (1, "email", "email") in fields
    assert (2, "first_name", "required") in fields
    assert (2, "phone_number", "length") in fields
    assert (1, "right_sph", "range") in fields and (1, "right_ax", "range") in fields
    rules = {(r.table_name, r.row_key, r.rule) for r in quality.check_rules(db).collect()}
    assert ("staff", 1, "salary") in rules
    unique = {(r.key_name, r.key_value, r.occurrences) for r in quality.check_unique(db).collect()}
    assert ("email", "c@x.example", 2) in unique
    refs = {(r.table_name, r.column_name, r.missing_value)
            for r in quality.check_references(db).collect()}
    assert ("prescription", "staff_id", 9) in refs and ("prescription", "customer_id", 1) in refs


def test_audit_summary_counts_match_the_checks(spark, sf001):
    db = load_db(spark, sf001)
    checks = quality.audit(db)
    summary = quality.audit_summary(checks)
    total = summary.agg(F.sum("violations")).first()[0]
    assert total == sum(df.count() for df in checks.values())
    clean, bad = quality.quarantine(db)
    for t in clean:
        assert clean[t].count() + bad[t].count() == db[t].count()


def test_only_faulty_rows_and_surplus_copies_are_quarantined(spark):
    sale = spark.createDataFrame([(1, 1), (2, 1)], "transaction_id long, transaction_type_id long")
    lines = spark.createDataFrame([
        # made up for the test: a negative quantity beside a good line, a line stored three times,
        # two prices for one product, and the better one of two when the other is faulty
        (1, 1, -1, D("5")), (1, 2, 1, D("5")), (1, 3, 1, D("5")), (1, 3, 1, D("5")), (1, 3, 1, D("5")),
        (2, 1, 1, D("5")), (2, 1, 1, D("6")), (2, 2, 0, D("5")), (2, 2, 4, D("5")),
    ], "transaction_id long, product_id long, quantity int, unit_price decimal(19,4)")
    products = spark.createDataFrame([(i, 1, "brand") for i in (1, 2, 3)], "product_id long, product_type_id long, brand string")
    tables = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    tables |= {"shop_transactions": conform(sale, "shop_transactions"),
               "sale_item": conform(lines, "sale_item"), "product": conform(products, "product")}
    clean, bad = quality.quarantine(Tables(spark, None, tables))

    def found(df):
        return sorted((r.transaction_id, r.product_id, r.quantity) for r in df["sale_item"].collect())

    assert found(clean) == [(1, 2, 1), (1, 3, 1), (2, 1, 1), (2, 2, 4)]
    assert found(bad) == [(1, 1, -1), (1, 3, 1), (1, 3, 1), (2, 1, 1), (2, 2, 0)]


def _task_sizes(df):
    return [r["count"] for r in df.groupBy(F.spark_partition_id()).count().collect()]


@pytest.fixture
def shuffled_joins(spark):
    """Joins that shuffle both sides to eight tasks, as those of large tables do."""
    made = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": "8"}
    before = {name: spark.conf.get(name) for name in made}
    for name, value in made.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_rows_without_a_reference_do_not_meet_in_one_task(spark, shuffled_joins):
    lines = spark.createDataFrame([(i, 7 if i == 5 else None) for i in range(800)], "transaction_id long, prescription_id long")
    keys = spark.createDataFrame([(1,)], "prescription_id long")
    marked = quality._with_missing(lines, [("prescription_id", keys, None)])
    assert max(_task_sizes(marked)) < 200
    assert [r.transaction_id for r in marked.where(F.size("_missing") > 0).collect()] == [5]


def test_rows_without_a_unique_key_do_not_meet_in_one_task(spark, shuffled_joins):
    specs = spark.createDataFrame([(i, "FRAME", "M1", None, None, None) for i in range(800)], SCHEMAS["product_spec"])
    marked = quality._marked(Tables(spark, frames={"product_spec": specs}), "product_spec", None)
    assert max(_task_sizes(marked)) < 200
    assert marked.where("_bad or _repeats").count() == 0


def test_faults_are_found_without_another_copy_of_the_table(spark, monkeypatch):
    stored = spark.createDataFrame([(1, "Steel", None), (2, "steel", None), (3, " ", None)], SCHEMAS["materials"]).localCheckpoint()
    monkeypatch.setattr(quality, "cut_lineage", None)
    rows = quality._row_faults(stored, "materials", []).collect()
    assert {r.material_id: r.reason for r in rows} == {
        1: "material_name: repeated", 2: "material_name: repeated", 3: "material_name: required"}
    assert len({r._row for r in rows}) == 3
