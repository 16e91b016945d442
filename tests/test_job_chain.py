"""Jobs run on the folders that jobs write, and dates never come from stray rows."""

import datetime as dt

from pyspark.sql import functions as F

from optiledger.plans import maintenance
from optiledger.sources.tables import load_db

AS_OF = dt.datetime(2025, 1, 1)


def test_names_kept_by_rejected_renames_stay_taken(spark, sf001):
    db = load_db(spark, sf001)
    stored = [(1, "Steel", None), (2, "Horn", None)]
    db = db.replace(materials=spark.createDataFrame(stored, db.materials.schema))
    requests = spark.createDataFrame([(1, 1, "horn", None), (2, None, "steel", None), (3, None, "Wood", None)],
                                     "seq long, material_id long, material_name string, description string")
    names = sorted(r.material_name for r in maintenance.upsert_materials(db, requests).output.collect())
    assert names == ["Horn", "Steel", "Wood"]


def test_staff_can_be_added(spark, sf001):
    db = load_db(spark, sf001)
    member = db.staff.where("email is not null").orderBy("staff_id").first()
    fields = ("seq long, staff_id long, first_name string, last_name string, email string, salary decimal(19,4), "
              "position string, date_of_birth date, phone_number string, job_start_date date")
    day = dt.date(2024, 5, 1)
    requests = spark.createDataFrame([
        (1, None, "Ada", "New", "ada.new@shop.example", 10, "Optician", None, None, day),
        (2, None, "Eve", "Twin", "ADA.new@shop.example", 10, "Optician", None, None, day),
        (3, None, "Bob", "Clash", member.email.strip(), 10, "Optician", None, None, day),
        (4, 10**9, "Not", "Known", "not.known@shop.example", 10, None, None, None, day)], fields.replace(
            "decimal(19,4)", "long")).withColumn("salary", F.col("salary").cast("decimal(19,4)"))
    result = maintenance.upsert_staff(db, requests)
    new = result.output.join(db.staff.select("staff_id"), "staff_id", "left_anti").collect()
    assert [(r.first_name, r.has_credentials) for r in new] == [("Ada", False)]
    assert new[0].staff_id == db.staff.agg(F.max("staff_id")).first()[0] + 1
    assert {r.seq for r in result.rejected.collect()} == {2, 3, 4}
