"""Declared schemas, codes and relationships of the shop's tables.

Every table is read with these schemas; nothing is inferred. Money is
``decimal(19,4)``, list prices ``decimal(18,2)``, dioptres ``decimal(4,2)`` and
tax rates ``decimal(5,2)`` (10.00 means 10%). Timestamps are local shop time
without a zone (``timestamp_ntz``).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(19, 4)
PRICE = T.DecimalType(18, 2)
DIOPTRE = T.DecimalType(4, 2)
RATE = T.DecimalType(5, 2)
SUM_MONEY = T.DecimalType(38, 4)
SUM_PRICE = T.DecimalType(38, 2)

L = T.LongType()
I = T.IntegerType()
S = T.StringType()
D = T.DateType()
TS = T.TimestampNTZType()
B = T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "staff": _struct(
        ("staff_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("salary", MONEY), ("position", S), ("date_of_birth", D),
        ("phone_number", S), ("job_start_date", D), ("has_credentials", B),
        ("last_login_date", TS),
    ),
    "materials": _struct(("material_id", L), ("material_name", S), ("description", S)),
    "product": _struct(
        ("product_id", L), ("brand", S), ("stock_quantity", I), ("price", PRICE),
        ("product_type_id", L),
    ),
    "product_spec": _struct(
        ("product_id", L), ("spec_kind", S), ("model_or_serial", S), ("colour", S),
        ("size", S), ("lens_type", S),
    ),
    "product_materials": _struct(
        ("id", L), ("product_id", L), ("material_id", L), ("component_part", S),
    ),
    "customers": _struct(
        ("customer_id", L), ("national_id", S), ("first_name", S), ("last_name", S),
        ("mail_address", S), ("insurance_info", S), ("registered_by_staff_id", L),
    ),
    "prescription": _struct(
        ("prescription_id", L), ("date_of_prescription", D), ("doctor_name", S),
        ("customer_id", L), ("staff_id", L),
        ("right_sph", DIOPTRE), ("right_cyl", DIOPTRE), ("right_ax", I),
        ("left_sph", DIOPTRE), ("left_cyl", DIOPTRE), ("left_ax", I),
    ),
    "shop_transactions": _struct(
        ("transaction_id", L), ("customer_id", L), ("staff_id", L),
        ("transaction_date", TS), ("total_amount", MONEY), ("remaining_balance", MONEY),
        ("transaction_type_id", L), ("repair_description", S), ("repair_status", S),
        ("invoice_id", L), ("invoice_number", S), ("is_e_invoice", B),
        ("invoice_status", S),
    ),
    "sale_item": _struct(
        ("transaction_id", L), ("product_id", L), ("quantity", I), ("unit_price", MONEY),
        ("prescription_id", L), ("tax_rate", RATE),
    ),
    "payment": _struct(
        ("payment_id", L), ("transaction_id", L), ("payment_date", TS),
        ("amount_paid", MONEY), ("payment_type", S), ("received_by", S),
        ("card_owner", S),
    ),
    "payment_requests": _struct(
        ("seq", L), ("requested_at", TS), ("transaction_id", L), ("amount_paid", MONEY),
        ("payment_type", S), ("received_by", S), ("card_owner", S),
    ),
    "baskets": _struct(
        ("seq", L), ("submitted_at", TS), ("customer_id", L), ("staff_id", L),
        ("product_ids", T.ArrayType(L, True)), ("quantities", T.ArrayType(I, True)),
        ("prescription_id", L),
    ),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

# Stored tables, without the two request streams.
STORED_TABLES: tuple[str, ...] = (
    "staff", "materials", "product", "product_spec", "product_materials", "customers",
    "prescription", "shop_transactions", "sale_item", "payment",
)

# Product type codes and their names.
PRODUCT_TYPES: dict[int, str] = {1: "FRAME", 2: "SUNGLASSES", 3: "CONTACTLENS", 4: "LENS"}
# Transaction type codes and their names.
TRANSACTION_TYPES: dict[int, str] = {1: "SALE", 2: "REPAIR"}
SALE, REPAIR = 1, 2

# Tax rate of a newly priced line by product type: frames and sunglasses 10%,
# both lens types 20%.
TAX_RATE_BY_TYPE: dict[int, str] = {1: "10.00", 2: "10.00", 3: "20.00", 4: "20.00"}
DEFAULT_TAX_RATE = "20.00"

# Low-stock threshold of the reports (stock below it is low).
REPORT_LOW_STOCK = 5

# Range limits of the field checks, inclusive.
SPHERE_LIMIT = "20"
CYLINDER_LIMIT = "10"
AXIS_MIN, AXIS_MAX = 0, 180
PAYMENT_MIN, PAYMENT_MAX = "0.01", "1000000"
REPAIR_MIN, REPAIR_MAX = "0.01", "100000"

# Foreign keys: (child table, child column, parent table, parent column).
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("customers", "registered_by_staff_id", "staff", "staff_id"),
    ("prescription", "staff_id", "staff", "staff_id"),
    ("shop_transactions", "staff_id", "staff", "staff_id"),
    ("prescription", "customer_id", "customers", "customer_id"),
    ("shop_transactions", "customer_id", "customers", "customer_id"),
    ("product_spec", "product_id", "product", "product_id"),
    ("product_materials", "product_id", "product", "product_id"),
    ("sale_item", "product_id", "product", "product_id"),
    ("product_materials", "material_id", "materials", "material_id"),
    ("sale_item", "prescription_id", "prescription", "prescription_id"),
    ("payment", "transaction_id", "shop_transactions", "transaction_id"),
)


def key_column(table: str) -> str:
    """The table's first column, used as the row key in audit output."""
    return SCHEMAS[table].fields[0].name
