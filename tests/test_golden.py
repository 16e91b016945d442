"""A hand-computed scenario: a sale, a repair and payments, checked through every report.

The shop below (two staff, one customer, four products, one prescription) and
its figures are made up for the test.
"""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from optiledger.plans import catalog, ledger, people, reports, writes
from optiledger.schema import SCHEMAS
from optiledger.sources.tables import Tables


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


@pytest.fixture(scope="module")
def story(spark):
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    empty.update(
        staff=frame(spark, "staff", [
            dict(staff_id=1, first_name="Ayla", last_name="Kaya", email="a@shop.example",
                 salary=D("10000"), position="Manager", date_of_birth=dt.date(1985, 1, 15),
                 job_start_date=dt.date(2020, 1, 1), has_credentials=True),
            dict(staff_id=2, first_name="Cem", last_name="Oz", email="c@shop.example",
                 salary=D("5000"), position="Sales", date_of_birth=dt.date(1990, 6, 20),
                 job_start_date=dt.date(2022, 3, 15), has_credentials=True)]),
        customers=frame(spark, "customers", [
            dict(customer_id=1, national_id="00000000001", first_name="Test",
                 last_name="Customer", insurance_info="SGK", registered_by_staff_id=1)]),
        product=frame(spark, "product", [
            dict(product_id=1, brand="Ray-Ban", stock_quantity=25, price=D("1500.00"),
                 product_type_id=1),
            dict(product_id=2, brand="Oakley", stock_quantity=15, price=D("2000.00"),
                 product_type_id=2),
            dict(product_id=3, brand="Acuvue", stock_quantity=50, price=D("350.00"),
                 product_type_id=3),
            dict(product_id=4, brand="Essilor", stock_quantity=30, price=D("800.00"),
                 product_type_id=4)]),
        product_spec=frame(spark, "product_spec", [
            dict(product_id=1, spec_kind="FRAME", model_or_serial="Wayfarer Classic",
                 colour="Black"),
            dict(product_id=2, spec_kind="SUNGLASSES", model_or_serial="OAK-2024-001",
                 size="52-18-140", colour="Matte Black")]),
        prescription=frame(spark, "prescription", [
            dict(prescription_id=1, date_of_prescription=dt.date(2024, 3, 1), customer_id=1,
                 staff_id=1, right_sph=D("-1.25"))]),
    )
    db = Tables(spark, None, empty)
    sale = writes.checkout(db, spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 10, 10, 0), 1, 2, [1, 4], [2, 1], 1)], SCHEMAS["baskets"]))
    db = sale.db
    cash = spark.createDataFrame([(1, dt.datetime(2024, 3, 10, 10, 5), 1, D("1000"), "Cash",
                                   "Ayla", None)], SCHEMAS["payment_requests"])
    db = writes.record_payments(db, cash).db
    repair = spark.createDataFrame([(2, 1, 1, "hinge", D("100"))],
                                   "seq long, customer_id long, staff_id long, "
                                   "repair_description string, repair_cost decimal(19,4)")
    db = writes.create_repairs(db, repair, dt.datetime(2024, 3, 10, 15, 0)).db
    cards = spark.createDataFrame(
        [(s, dt.datetime(2024, 4, 2, 9, s), 2, D(a), "CreditCard", None, "AYLA KAYA")
         for s, a in ((3, "60"), (4, "50"), (5, "40"))], SCHEMAS["payment_requests"])
    paid = writes.record_payments(db, cards)
    return paid, sale


def test_sale_totals_and_stock(story):
    paid, _ = story
    db = paid.db
    t1 = ledger.transaction_totals(db).where("transaction_id = 1").collect()[0]
    assert (t1.sub_total, t1.tax_amount, t1.line_total, t1.amount_paid) == (
        D("3800"), D("460"), D("4260"), D("1000"))
    stock = {r.product_id: r.stock_quantity for r in db.product.collect()}
    assert (stock[1], stock[4]) == (23, 29)
    totals = reports.inventory_totals(db).collect()[0]
    assert (totals.total_value, totals.total_units) == (D("105200.00"), 117)


def test_card_payments_are_decided_in_order(story):
    paid, _ = story
    decided = {r.seq: (r.accepted, r.balance_after)
               for r in writes.apply_payments(paid.db.replace(
                   shop_transactions=paid.db.shop_transactions.withColumn(
                       "remaining_balance", F.when(F.col("transaction_id") == 2, D("100"))
                       .otherwise(F.col("remaining_balance")).cast("decimal(19,4)"))),
                   paid.db.spark.createDataFrame(
                       [(s, dt.datetime(2024, 4, 2), 2, D(a), "CreditCard", None, None)
                        for s, a in ((3, "60"), (4, "50"), (5, "40"))],
                       SCHEMAS["payment_requests"])).output.collect()}
    assert decided == {3: (True, D("40")), 4: (False, D("40")), 5: (True, D("0"))}
    balance = paid.db.shop_transactions.where("transaction_id = 2").collect()[0]
    assert balance.remaining_balance == D("0")


def test_daily_and_monthly_reports(story):
    db = story[0].db
    daily = {r.report_date: tuple(r)[1:] for r in reports.daily_financial_summary(db).collect()}
    assert daily[dt.date(2024, 3, 10)] == (D("4360"), D("1000"), D("3260"), 2)
    assert daily[dt.date(2024, 4, 2)] == (D("0"), D("100"), D("0"), 0)
    may = reports.monthly_financial_report(db, [(2024, 5)]).collect()[0]
    assert tuple(may) == ("2024 - 5", D("0"), D("0"), D("0"), 0)


def test_staff_performance_counts_the_end_day_only_at_midnight(story):
    db = story[0].db
    short = {r.staff_id: (r.total_transactions, r.total_revenue) for r in
             reports.staff_performance(db, dt.date(2024, 3, 1), dt.date(2024, 3, 10)).collect()}
    assert short == {1: (0, D("0")), 2: (0, D("0"))}
    longer = {r.staff_id: (r.total_transactions, r.total_revenue, r.rank) for r in
              reports.staff_performance(db, dt.date(2024, 3, 1), dt.date(2024, 3, 11)).collect()}
    assert longer == {2: (1, D("4260"), 1), 1: (0, D("0"), 2)}


def test_balances_statuses_and_roster(story):
    db = story[0].db
    bal = reports.customer_balances(db).collect()[0]
    assert (bal.total_outstanding, bal.last_transaction_date, bal.transaction_count) == (
        D("3260"), dt.datetime(2024, 3, 10, 15, 0), 2)
    status = {r.transaction_id: r.payment_status for r in ledger.payment_status(db).collect()}
    assert status == {1: "Partial", 2: "Completed"}
    roster = {r.staff_id: (r.age, r.years_of_experience)
              for r in people.staff_roster(db, dt.date(2024, 3, 10)).collect()}
    assert roster[2] == (34, 2)


def test_catalog_fallbacks(story):
    db = story[0].db
    cat = {r.product_id: (r.model_or_serial, r.color_info)
           for r in catalog.product_catalog(db).collect()}
    assert cat[3] == ("Tanımsız", "Standart") and cat[4] == ("Tanımsız", "Standart")
    found = {r.product_id: (r.model_or_serial, r.color_info)
             for r in catalog.search_products(db).collect()}
    assert found[3] == (None, "N/A")
