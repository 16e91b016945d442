"""Write operators on small tables built in the test, with odd rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from optiledger.plans import maintenance, writes
from optiledger.schema import SCHEMAS
from optiledger.sources.tables import Tables

T0 = dt.datetime(2024, 3, 10, 10, 0)


def frame(spark, table, rows):
    schema = SCHEMAS[table]
    full = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


@pytest.fixture()
def shop(spark):
    """A tiny shop: two staff, one customer, four products, one prescription."""
    staff = frame(spark, "staff", [
        dict(staff_id=1, first_name="Ayla", last_name="Kaya", email="a@shop.example",
             salary=D("10000"), position="Manager", job_start_date=dt.date(2020, 1, 1),
             date_of_birth=dt.date(1985, 1, 15), has_credentials=True),
        dict(staff_id=2, first_name="Cem", last_name="Oz", email="c@shop.example",
             salary=D("5000"), position="Sales", job_start_date=dt.date(2022, 3, 15),
             date_of_birth=dt.date(1990, 6, 20), has_credentials=True),
    ])
    customers = frame(spark, "customers", [
        dict(customer_id=1, national_id="00000000001", first_name="Test", last_name="Customer",
             insurance_info="SGK", registered_by_staff_id=1)])
    product = frame(spark, "product", [
        dict(product_id=1, brand="Ray-Ban", stock_quantity=25, price=D("1500.00"), product_type_id=1),
        dict(product_id=2, brand="Oakley", stock_quantity=15, price=D("2000.00"), product_type_id=2),
        dict(product_id=3, brand="Acuvue", stock_quantity=50, price=D("350.00"), product_type_id=3),
        dict(product_id=4, brand="Essilor", stock_quantity=30, price=D("800.00"), product_type_id=4),
    ])
    spec = frame(spark, "product_spec", [
        dict(product_id=1, spec_kind="FRAME", model_or_serial="Wayfarer Classic", colour="Black"),
        dict(product_id=2, spec_kind="SUNGLASSES", model_or_serial="OAK-2024-001",
             size="52-18-140", colour="Matte Black")])
    rx = frame(spark, "prescription", [
        dict(prescription_id=1, date_of_prescription=dt.date(2024, 3, 1), customer_id=1,
             staff_id=1, right_sph=D("-1.25"))])
    empty = {t: spark.createDataFrame([], SCHEMAS[t]) for t in SCHEMAS}
    empty.update(staff=staff, customers=customers, product=product, product_spec=spec,
                 prescription=rx)
    return Tables(spark, None, empty)


def basket(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["baskets"])


def test_checkout_prices_lines_lowers_stock_and_sets_totals(spark, shop):
    b = basket(spark, [(1, T0, 1, 2, [1, 4], [2, 1], 1)])
    res = writes.checkout(shop, b)
    out = res.output.collect()[0]
    assert out.accepted and out.transaction_id == 1 and out.line_count == 2
    # 2 x 1500 x 1.10 + 1 x 800 x 1.20
    assert out.total_amount == D("4260.0000")
    stock = {r.product_id: r.stock_quantity for r in res.db.product.collect()}
    assert stock[1] == 23 and stock[4] == 29
    lines = {r.product_id: (r.quantity, r.unit_price, r.tax_rate, r.prescription_id)
             for r in res.db.sale_item.collect()}
    assert lines == {1: (2, D("1500.0000"), D("10.00"), 1), 4: (1, D("800.0000"), D("20.00"), 1)}


def test_checkout_rejects_whole_baskets_and_single_lines(spark, shop):
    b = basket(spark, [
        (1, T0, 1, 2, [3], [1], None),                       # lens without prescription
        (2, T0, 0, 2, [1], [1], None),                       # customer 0
        (3, T0, 1, 2, [0, -1], [1, 1], None),                # no product chosen
        (4, T0, 1, 2, [1, 99, 2, 1], [30, 1, None, 0], None),  # too many, unknown, NULL qty, zero
        (4, T0, 1, 2, [1, 99, 2, 1], [30, 1, None, 0], None),  # replay, made up for the test
    ])
    res = writes.checkout(shop, b)
    got = {r.seq: (r.accepted, r.transaction_id, r.line_count) for r in res.output.collect()}
    assert got == {1: (False, None, 0), 2: (False, None, 0), 3: (False, None, 0),
                   4: (True, 1, 1)}
    reasons = {(r.seq, r.position): r.reason for r in res.rejected.collect()}
    assert reasons[(1, None)] == "prescription required"
    assert reasons[(4, 0)] == "insufficient stock"
    assert reasons[(4, 1)] == "unknown product"


def test_merge_keeps_first_price_and_accumulate_uses_current_price(spark, shop):
    sale = writes.checkout(shop, basket(spark, [(1, T0, 1, 2, [1], [2], None)]))
    repriced = sale.db.replace(product=sale.db.product.withColumn(
        "price", F.when(F.col("product_id") == 1, F.lit(D("1600.00")).cast("decimal(18,2)"))
        .otherwise(F.col("price"))))
    req = spark.createDataFrame([(1, 1, 1, None)],
                                "transaction_id long, product_id long, quantity int, "
                                "prescription_id long")
    priced = writes.price_sale_items(repriced, req).output
    merged = writes.merge_sale_items(repriced, priced).db
    line = merged.sale_item.collect()[0]
    assert (line.quantity, line.unit_price) == (3, D("1500.0000"))
    header = writes.accumulate_totals(merged, priced).db.shop_transactions.collect()[0]
    assert header.total_amount == D("5060.0000")  # 3300 + 1600 x 1.10


def test_record_payments_keeps_type_detail_and_new_ids(spark, shop):
    sale = writes.checkout(shop, basket(spark, [(1, T0, 1, 2, [2], [1], None)]))
    req = spark.createDataFrame([
        (5, T0, 1, D("100"), "cash", "Ayla", "X"),
        (6, T0, 1, D("100"), "CreditCard", "Ayla", "AYLA KAYA"),
        (7, T0, 1, D("100"), "BankTransfer", "Ayla", "X"),
        (8, T0, 1, D("99999"), "Cash", None, None),
    ], SCHEMAS["payment_requests"])
    res = writes.record_payments(sale.db, req)
    got = [(r.payment_id, r.seq, r.received_by, r.card_owner)
           for r in res.output.orderBy("seq").collect()]
    assert got == [(1, 5, "Ayla", None), (2, 6, None, "AYLA KAYA"), (3, 7, None, None)]
    balance = res.db.shop_transactions.collect()[0].remaining_balance
    assert balance == D("2200.0000") - D("300")


def test_replace_product_materials_drops_blank_ids_before_pairing(spark, shop):
    req = spark.createDataFrame([(1, 1, "1,,2", "Front,Temple,Bridge"),
                                 (2, 3, "1", "Front")],
                                "seq long, product_id long, material_ids string, "
                                "component_parts string")
    res = maintenance.replace_product_materials(shop, req)
    links = sorted((r.product_id, r.material_id, r.component_part)
                   for r in res.db.product_materials.collect())
    assert links == [(1, 1, "Front"), (1, 2, "Temple")]
    assert [r.reason for r in res.rejected.collect()] == ["not a frame or sunglasses"]


def test_create_repairs_checks_cost_and_description(spark, shop):
    req = spark.createDataFrame([
        (1, 1, 1, "glued hinge", D("100")), (2, 1, 1, "x" * 256, D("100")),
        (3, 1, 1, None, D("0")), (4, 1, 9, None, D("50")),
    ], "seq long, customer_id long, staff_id long, repair_description string, "
       "repair_cost decimal(19,4)")
    res = writes.create_repairs(shop, req, dt.datetime(2025, 1, 1))
    rows = res.output.collect()
    assert [(r.seq, r.transaction_id, r.total_amount, r.repair_status) for r in rows] == [
        (1, 1, D("100.0000"), "Pending")]
    assert sorted(r.reason for r in res.rejected.collect()) == [
        "cost out of range", "description too long", "unknown staff"]


def test_upsert_materials_trims_and_keeps_names_unique(spark, shop):
    mats = spark.createDataFrame([(1, "Acetate", None), (2, "Titanium", "light")],
                                 SCHEMAS["materials"])
    db = shop.replace(materials=mats)
    req = spark.createDataFrame([(1, 1, " Acetate ", None), (2, 2, "  ", None),
                                 (10, None, "acetate", None), (11, None, " Steel ", None)],
                                "seq long, material_id long, material_name string, "
                                "description string")
    res = maintenance.upsert_materials(db, req)
    got = sorted((r.material_id, r.material_name) for r in res.db.materials.collect())
    assert got == [(1, "Acetate"), (2, "Titanium"), (3, "Steel")]


def test_apply_defaults_fills_only_omitted_columns(spark):
    rows = spark.createDataFrame([(1, 2, D("5"), None)],
                                 "transaction_id long, product_id long, "
                                 "unit_price decimal(19,4), prescription_id long")
    out = maintenance.apply_defaults(rows, "sale_item", dt.datetime(2025, 1, 1)).collect()[0]
    assert (out.quantity, out.tax_rate, out.prescription_id) == (1, D("20.00"), None)


def test_add_prescriptions_only_by_prescribers(spark, shop):
    req = spark.createDataFrame([
        (1, 1, 1, None, D("1.00"), None, 90, None, None, None, dt.date(2025, 1, 1)),
        (2, 2, 1, None, D("1.00"), None, 90, None, None, None, dt.date(2025, 1, 1)),
        (3, 1, 1, None, D("1.00"), None, 181, None, None, None, dt.date(2025, 1, 1)),
    ], "seq long, author long, customer_id long, doctor_name string, right_sph decimal(4,2), "
       "right_cyl decimal(4,2), right_ax int, left_sph decimal(4,2), left_cyl decimal(4,2), "
       "left_ax int, date_of_prescription date")
    res = maintenance.add_prescriptions(shop, req)
    got = {r.seq: (r.accepted, r.new_prescription_id) for r in res.output.collect()}
    assert got == {1: (True, 2), 2: (False, None), 3: (False, None)}


def test_optional_quantity_limits(spark, shop):
    from optiledger.plans import quality

    b = basket(spark, [(1, T0, 1, 2, [1], [101], None), (2, T0, 1, 2, [2], [3], None)])
    res = writes.checkout(shop, b, entry_quantity_limit=100)
    got = {r.seq: r.accepted for r in res.output.collect()}
    assert got == {1: False, 2: True}
    # without the limit the basket stands and only its line fails: 101 exceeds stock 25
    plain = {r.seq: (r.accepted, r.line_count) for r in writes.checkout(shop, b).output.collect()}
    assert plain == {1: (True, 0), 2: (True, 1)}
    sold = res.db.replace(sale_item=res.db.sale_item.withColumn("quantity", F.lit(1001)))
    rows = quality.check_fields(sold, tables=(), line_quantity_limit=1000).collect()
    assert [(r.table_name, r.column_name, r.rule) for r in rows] == [
        ("sale_item", "quantity", "range")]


def test_add_products_lets_a_null_price_pass(spark, shop):
    req = spark.createDataFrame([
        (1, "Lumo", 3, None, 1, "LM-1", "Red", None, None, 7),
        (2, "Lumo", 3, D("-1.00"), 1, "LM-2", None, None, None, None),
        (3, "Lumo", 3, D("10.00"), 3, "CL-9", None, None, "daily", 7),
    ], "seq long, brand string, stock_quantity int, price decimal(18,2), product_type_id long, "
       "model_or_serial string, colour string, size string, lens_type string, material_id long")
    res = maintenance.add_products(shop, req)
    got = {r.seq: (r.product_id, r.spec_kind, r.material_id) for r in res.output.collect()}
    assert got == {1: (5, "FRAME", 7), 3: (6, "CONTACTLENS", None)}
    assert [r.reason for r in res.rejected.collect()] == ["negative price"]
