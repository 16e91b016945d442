"""Laws of the load and id operators: idempotent loads, partition-independent ids."""

from pyspark.sql import functions as F

from optiledger.operators.ids import assign_ids
from optiledger.plans import maintenance
from optiledger.sources.tables import load_db


def test_offering_the_same_rows_again_inserts_nothing(spark, sf001):
    db = load_db(spark, sf001)
    offered = db.staff.select(
        (F.col("staff_id") + 1000).alias("seq"), "first_name", "last_name",
        F.concat(F.lit("new."), F.col("email")).alias("email"), "salary", "position",
        "date_of_birth", "phone_number", "job_start_date",
        F.lit(False).alias("has_credentials"),
        F.lit(None).cast("timestamp_ntz").alias("last_login_date"))
    once, inserted = maintenance.insert_if_absent(db.staff, offered, "email", "staff_id")
    twice, again = maintenance.insert_if_absent(once, offered, "email", "staff_id")
    assert inserted.count() == db.staff.count()
    assert again.count() == 0
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_new_ids_do_not_depend_on_partitioning(spark, sf001):
    db = load_db(spark, sf001)
    rows = db.baskets.select("seq").distinct()

    def ids(df):
        out = assign_ids(df, [F.col("seq")], db.shop_transactions, "transaction_id", "new_id")
        return sorted((r.seq, r.new_id) for r in out.collect())

    a = ids(rows.repartition(1))
    b = ids(rows.repartition(13, "seq"))
    assert a == b
    top = db.shop_transactions.agg(F.max("transaction_id")).first()[0]
    assert [n for _, n in a] == list(range(top + 1, top + 1 + len(a)))
