"""Customers, staff and prescriptions: directories, roles and labels."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optiledger.functions.exprs import full_name, signed_dioptre
from optiledger.schema import PRODUCT_TYPES
from optiledger.sources.tables import Tables, load_db

# Upper-cased positions that make a staff member an administrator.
ADMIN_POSITIONS = ("MANAGER", "ADMIN")
# Lower-cased fragments of a position that allow writing prescriptions.
PRESCRIBER_WORDS = ("optician", "optometrist", "göz")


def customer_directory(db: Tables, keys: DataFrame | None = None) -> DataFrame:
    """Customers with the registering staff member's name, by last then first name."""
    c = db.customers
    if keys is not None:
        c = c.join(keys.select("customer_id").distinct(), "customer_id", "left_semi")
    staff = db.staff.select(F.col("staff_id").alias("registered_by_staff_id"),
                            full_name().alias("staff_name"))
    return c.join(staff, "registered_by_staff_id").select(
        "customer_id", "national_id", "first_name", "last_name", "mail_address",
        "insurance_info", "registered_by_staff_id", "staff_name",
    ).orderBy("last_name", "first_name", "customer_id")


def staff_roster(db: Tables, as_of: dt.date) -> DataFrame:
    """Staff with age, years of experience and credential flag.

    Age and experience count calendar years crossed (year of as_of minus the
    year of the date), not birthdays.
    """
    year = as_of.year
    s = db.staff
    return s.select(
        "staff_id", "first_name", "last_name", "email", "salary", "position", "date_of_birth",
        (F.lit(year) - F.year("date_of_birth")).cast("int").alias("age"),
        "phone_number", "job_start_date",
        (F.lit(year) - F.year("job_start_date")).cast("int").alias("years_of_experience"),
        "has_credentials",
    ).orderBy("last_name", "first_name", "staff_id")


def is_admin(position: Column) -> Column:
    return F.coalesce(F.upper(position).isin(*ADMIN_POSITIONS), F.lit(False))


def may_prescribe(position: Column) -> Column:
    lower = F.lower(position)
    hit = None
    for w in PRESCRIBER_WORDS:
        h = lower.contains(w)
        hit = h if hit is None else hit | h
    return F.coalesce(is_admin(position) | hit, F.lit(False))


def staff_roles(db: Tables) -> DataFrame:
    """Per staff member: administrator flag and permission to prescribe."""
    pos = F.col("position")
    return db.staff.select("staff_id", "position", is_admin(pos).alias("is_admin"),
                           may_prescribe(pos).alias("may_prescribe"))


def prescription_history(db: Tables, customers: DataFrame | None = None,
                         keys: DataFrame | None = None) -> DataFrame:
    """Prescriptions with customer name and optional examiner, newest first."""
    rx = db.prescription
    if customers is not None:
        rx = rx.join(customers.select("customer_id").distinct(), "customer_id", "left_semi")
    if keys is not None:
        rx = rx.join(keys.select("prescription_id").distinct(), "prescription_id", "left_semi")
    cust = db.customers.select("customer_id", full_name().alias("customer_name"))
    staff = db.staff.select("staff_id", full_name().alias("examiner_name"))
    return (
        rx.join(cust, "customer_id").join(staff, "staff_id", "left")
        .select(*db.prescription.columns, "customer_name", "examiner_name")
        .orderBy(F.col("date_of_prescription").desc(), F.col("prescription_id").desc())
    )


def feed_label() -> Column:
    doctor = F.when(F.col("doctor_name").isNull() | (F.col("doctor_name") == ""),
                    F.lit("Internal")).otherwise(F.col("doctor_name"))
    return F.concat(
        F.date_format("date_of_prescription", "dd.MM.yyyy"), F.lit(" - "), doctor,
        F.lit(" (R: "), F.coalesce(signed_dioptre("right_sph"), F.lit("N/A")), F.lit(")"),
    )


def _eye_label(side: str) -> Column:
    sph, cyl, ax = (F.col(f"{side}_{m}") for m in ("sph", "cyl", "ax"))
    return F.when(sph.isNull(), F.lit("Not specified")).otherwise(F.concat(
        F.lit("SPH: "), signed_dioptre(sph),
        F.lit(" | CYL: "), F.coalesce(signed_dioptre(cyl), F.lit("")),
        F.lit(" | AX: "), F.coalesce(ax.cast("string"), F.lit("")), F.lit("°"),
    ))


def _compact(side: str) -> Column:
    sph, cyl, ax = (F.col(f"{side}_{m}") for m in ("sph", "cyl", "ax"))
    return F.when(sph.isNull(), F.lit("-")).otherwise(F.concat(
        signed_dioptre(sph), F.lit(" / "), F.coalesce(signed_dioptre(cyl), F.lit("0")),
        F.lit(" × "), F.coalesce(ax, F.lit(0)).cast("string"), F.lit("°"),
    ))


def prescription_labels(db: Tables) -> DataFrame:
    """Picker label, per-eye label and compact per-eye label of every prescription."""
    return db.prescription.select(
        "prescription_id", feed_label().alias("feed_label"),
        _eye_label("right").alias("right_eye_label"), _eye_label("left").alias("left_eye_label"),
        _compact("right").alias("right_compact"), _compact("left").alias("left_compact"),
    )


def dimension_lists(db: Tables, names: tuple[str, ...] | None = None) -> DataFrame:
    """Id and label lists for form pickers, each in its display order.

    Customers by first name, staff and product types by id, materials by
    name, ties by id; the lists follow each other in that order. ``names``
    picks some of the lists ('customer', 'staff', 'product_type', 'material'). The sort is
    a distributed range sort, since the customer list grows with the ledger.
    """
    spark = db.spark
    customers = db.customers.select(
        F.lit("customer").alias("list_name"), F.col("customer_id").alias("id"),
        full_name().alias("label"), F.lit(None).cast("string").alias("description"),
        F.lit(0).alias("_list"), F.col("first_name").alias("_sort"))
    staff = db.staff.select(
        F.lit("staff").alias("list_name"), F.col("staff_id").alias("id"),
        full_name().alias("label"), F.lit(None).cast("string").alias("description"),
        F.lit(1).alias("_list"), F.lit(None).cast("string").alias("_sort"))
    types = spark.createDataFrame(
        [("product_type", k, v, None, 2, None) for k, v in PRODUCT_TYPES.items()],
        "list_name string, id bigint, label string, description string, _list int, "
        "_sort string")
    mats = db.materials.select(
        F.lit("material").alias("list_name"), F.col("material_id").alias("id"),
        F.col("material_name").alias("label"),
        F.coalesce("description", F.lit("")).alias("description"),
        F.lit(3).alias("_list"), F.col("material_name").alias("_sort"))
    lists = {"customer": customers, "staff": staff, "product_type": types, "material": mats}
    chosen = [df for n, df in lists.items() if names is None or n in names]
    allrows = chosen[0]
    for df in chosen[1:]:
        allrows = allrows.unionByName(df)
    return allrows.orderBy("_list", F.col("_sort").asc_nulls_first(), "id").drop("_list", "_sort")


def customer_directory_job(spark, source: str) -> DataFrame:
    return customer_directory(load_db(spark, source))


def staff_roster_job(spark, source: str, as_of: dt.date) -> DataFrame:
    return staff_roster(load_db(spark, source), as_of)


def staff_roles_job(spark, source: str) -> DataFrame:
    return staff_roles(load_db(spark, source))


def prescription_history_job(spark, source: str) -> DataFrame:
    return prescription_history(load_db(spark, source))


def prescription_labels_job(spark, source: str) -> DataFrame:
    return prescription_labels(load_db(spark, source))


def dimension_lists_job(spark, source: str) -> DataFrame:
    return dimension_lists(load_db(spark, source))


def customer_profile(db: Tables, k: int = 5, keys: DataFrame | None = None) -> DataFrame:
    """One row per customer for the detail page.

    Holds the customer's fields, the registering staff member, all
    prescriptions and the k latest sales and repairs as nested lists (newest
    first), and the number of prescriptions and the latest one. Each
    customer's sales are cut to k rows per task before the shuffle, so even
    the walk-in account carries only k rows; prescriptions belong to one
    person and stay few.
    """
    from pyspark.sql import Window

    from optiledger.functions.exprs import transaction_type_name

    c = db.customers
    if keys is not None:
        c = c.join(keys.select("customer_id").distinct(), "customer_id", "left_semi")
    staff = db.staff.select(F.col("staff_id").alias("registered_by_staff_id"),
                            full_name().alias("registered_by"))
    rx = db.prescription.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("prescription_count"),
        F.max_by("prescription_id", F.struct("date_of_prescription", "prescription_id"))
        .alias("latest_prescription_id"),
        F.max("date_of_prescription").alias("latest_prescription_date"),
        F.sort_array(F.collect_list(F.struct(
            "date_of_prescription", "prescription_id", "doctor_name", "staff_id",
            "right_sph", "right_cyl", "right_ax", "left_sph", "left_cyl", "left_ax")), asc=False)
        .alias("prescriptions"))
    w = Window.partitionBy("customer_id").orderBy(
        F.col("transaction_date").desc_nulls_last(), F.col("transaction_id").desc())
    recent = (db.shop_transactions.where(F.col("transaction_type_id").isin(1, 2))
              .withColumn("recency", F.row_number().over(w)).where(F.col("recency") <= k)
              .groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct(
                  "recency", "transaction_id", "transaction_date",
                  transaction_type_name().alias("type_name"), "total_amount",
                  "remaining_balance"))).alias("recent_transactions")))
    return (c.join(staff, "registered_by_staff_id", "left").join(rx, "customer_id", "left")
            .join(recent, "customer_id", "left")
            .select("customer_id", "national_id", "first_name", "last_name", "mail_address",
                    "insurance_info", "registered_by_staff_id", "registered_by",
                    F.coalesce("prescription_count", F.lit(0).cast("long"))
                    .alias("prescription_count"),
                    "latest_prescription_id", "latest_prescription_date",
                    F.coalesce("recent_transactions", F.array().cast(
                        "array<struct<recency:int,transaction_id:bigint,"
                        "transaction_date:timestamp_ntz,type_name:string,"
                        "total_amount:decimal(19,4),remaining_balance:decimal(19,4)>>"))
                    .alias("recent_transactions"),
                    F.coalesce("prescriptions", F.array().cast(rx.schema["prescriptions"].dataType))
                    .alias("prescriptions")))


def customer_profile_job(spark, source: str) -> DataFrame:
    return customer_profile(load_db(spark, source))
