"""Data-quality audits of the stored tables.

Each check returns its violations as rows. Field and rule checks are one
projection per table that explodes an array of failed rules, so every table
is scanned once per check; key checks are grouped counts; reference checks
are anti joins per relationship. None of them collects data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optiledger.functions.exprs import blank, dec
from optiledger.plans.ledger import basket_lines
from optiledger.plans.maintenance import EMAIL_SHAPE
from optiledger.schema import (
    AXIS_MAX, AXIS_MIN, CYLINDER_LIMIT, PAYMENT_MAX, PAYMENT_MIN, REFERENCES, REPAIR_MAX,
    REPAIR_MIN, SPHERE_LIMIT, STORED_TABLES, key_column,
)
from optiledger.sources.storage import cut_lineage
from optiledger.sources.tables import Tables, load_db

FIELD_TABLES = ("staff", "customers", "materials", "product", "product_spec",
                "product_materials", "prescription", "shop_transactions", "payment")

# Columns that must hold non-blank text.
REQUIRED = ("first_name", "last_name", "email", "national_id", "material_name", "brand",
            "model_or_serial")

# Length limits in characters, by column name.
LENGTH_LIMITS = {
    "phone_number": 15,
    "national_id": 20, "size": 20, "invoice_status": 20, "payment_type": 20,
    "first_name": 50, "last_name": 50, "position": 50, "material_name": 50, "brand": 50,
    "colour": 50, "lens_type": 50, "component_part": 50, "repair_status": 50,
    "invoice_number": 50, "received_by": 50,
    "email": 100, "mail_address": 100, "insurance_info": 100, "doctor_name": 100,
    "card_owner": 100,
    "description": 255, "repair_description": 255,
}
# model_or_serial: 100 for frame models, 50 for serials of the other kinds.
FRAME_MODEL_LIMIT, SERIAL_LIMIT = 100, 50

EMAIL_COLUMNS = ("email", "mail_address")


def _violations(df: DataFrame, table: str, checks: list[tuple[str, str, Column]]) -> DataFrame:
    """Rows (table_name, row_key, column_name, rule) for every failed check."""
    key = key_column(table)
    if not checks:
        return df.sparkSession.createDataFrame(
            [], "table_name string, row_key bigint, column_name string, rule string")
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)),
                           F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule")))
                    for c, r, cond in checks])
    return df.select(F.col(key).alias("row_key"),
                     F.explode(F.filter(arr, lambda x: x.isNotNull())).alias("v")).select(
        F.lit(table).alias("table_name"), "row_key", "v.column_name", "v.rule")


def field_checks(table: str, columns: list[str]) -> list[tuple[str, str, Column]]:
    checks = []
    for c in columns:
        if c in REQUIRED:
            checks.append((c, "required", blank(c)))
    for c in columns:
        if c == "model_or_serial":
            limit = F.when(F.col("spec_kind") == "FRAME", F.lit(FRAME_MODEL_LIMIT)).otherwise(
                F.lit(SERIAL_LIMIT))
            checks.append((c, "length", F.length(c) > limit))
        elif c in LENGTH_LIMITS:
            checks.append((c, "length", F.length(c) > LENGTH_LIMITS[c]))
    for c in columns:
        if c in EMAIL_COLUMNS:
            checks.append((c, "email", F.col(c).isNotNull() & ~F.col(c).rlike(EMAIL_SHAPE)))
    if table == "prescription":
        for side in ("right", "left"):
            checks.append((f"{side}_sph", "range",
                           F.abs(F.col(f"{side}_sph")) > F.lit(int(SPHERE_LIMIT))))
            checks.append((f"{side}_cyl", "range",
                           F.abs(F.col(f"{side}_cyl")) > F.lit(int(CYLINDER_LIMIT))))
            checks.append((f"{side}_ax", "range",
                           (F.col(f"{side}_ax") < AXIS_MIN) | (F.col(f"{side}_ax") > AXIS_MAX)))
    if table == "payment":
        a = F.col("amount_paid")
        checks.append(("amount_paid", "range", (a < dec(PAYMENT_MIN)) | (a > dec(PAYMENT_MAX))))
    if table == "shop_transactions":
        a = F.col("total_amount")
        checks.append(("total_amount", "range", (F.col("transaction_type_id") == 2)
                       & ((a < dec(REPAIR_MIN)) | (a > dec(REPAIR_MAX)))))
    return checks


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_fields(db: Tables, tables=FIELD_TABLES,
                 line_quantity_limit: int | None = None) -> DataFrame:
    """Required fields, length limits, e-mail shape and numeric ranges, per stored row.

    ``line_quantity_limit`` (opt-in, e.g. 1000) also checks that stored sale
    line quantities lie in 1..limit; the lines are left out otherwise.
    """
    parts = [_violations(db[t], t, field_checks(t, db[t].columns)) for t in tables]
    if line_quantity_limit is not None:
        q = F.col("quantity")
        parts.append(_violations(db.sale_item, "sale_item", [
            ("quantity", "range", (q < 1) | (q > line_quantity_limit))]))
    return _union(parts)


def _rule_checks() -> dict[str, list[tuple[str, str, Column]]]:
    return {
        "staff": [("salary", "salary", F.col("salary") < 0)],
        "product": [("stock_quantity", "stock", F.col("stock_quantity") < 0),
                    ("price", "price", F.col("price") < 0)],
        "shop_transactions": [("remaining_balance", "balance",
                               (F.col("remaining_balance") < 0)
                               | (F.col("remaining_balance") > F.col("total_amount")))],
        "sale_item": [("quantity", "quantity", F.col("quantity") <= 0)],
        "payment": [("amount_paid", "payment", F.col("amount_paid") <= 0)],
    }


def check_rules(db: Tables) -> DataFrame:
    """Non-negative salary, stock and price; balance within total; positive quantity and payment."""
    return _union([_violations(db[t], t, checks).select("table_name", "row_key", "rule")
                   for t, checks in _rule_checks().items()])


# Keys checked for uniqueness: table -> list of (key name, columns).
UNIQUE_KEYS: dict[str, list[tuple[str, list[str]]]] = {
    "staff": [("staff_id", ["staff_id"]), ("email", ["email"]),
              ("phone_number", ["phone_number"])],
    "customers": [("customer_id", ["customer_id"]), ("national_id", ["national_id"]),
                  ("mail_address", ["mail_address"])],
    "materials": [("material_id", ["material_id"]), ("material_name", ["material_name"])],
    "product": [("product_id", ["product_id"])],
    "product_spec": [("product_id+spec_kind", ["product_id", "spec_kind"]),
                     ("model_or_serial", ["model_or_serial"])],
    "product_materials": [("id", ["id"])],
    "prescription": [("prescription_id", ["prescription_id"])],
    "shop_transactions": [("transaction_id", ["transaction_id"]), ("invoice_id", ["invoice_id"]),
                          ("invoice_number", ["invoice_number"])],
    "sale_item": [("transaction_id+product_id", ["transaction_id", "product_id"])],
    "payment": [("payment_id", ["payment_id"])],
}


def _compared(df: DataFrame, columns: list[str]) -> list[Column]:
    """Key parts as they are compared: text in lower case."""
    return [F.lower(F.col(c)) if df.schema[c].dataType.typeName() == "string"
            else F.col(c).cast("string") for c in columns]


def check_unique(db: Tables, nulls_equal: bool = False) -> DataFrame:
    """Every key value held by two or more stored rows; text ignores case, NULLs never collide.

    Each table is read once: every row emits one (key name, compared value,
    stored value) entry per key, and one grouped count per table finds the
    values held more than once. Serials must be unique only among non-frame
    rows (frame models may repeat). ``key_value`` shows the stored text when
    every copy is spelled the same, and the lower-cased value that was
    compared when spellings differ in case. With ``nulls_equal`` a NULL key
    part counts as a value, so rows with NULL keys collide with each other.
    """
    parts = []
    for t in UNIQUE_KEYS:
        parts.append(repeated_keys(db[t], t, nulls_equal).select(
            F.lit(t).alias("table_name"), "key_name",
            F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).otherwise(F.col("k")).alias("key_value"), "occurrences"))
    return _union(parts)


def _key_entries(df: DataFrame, table: str, nulls_equal: bool = False) -> Column:
    """The unique keys of a row: name, value as compared (``k``) and as stored (``shown``)."""
    entries = []
    for name, cols in UNIQUE_KEYS[table]:
        lowered = _compared(df, cols)
        shown = [F.col(c).cast("string") for c in cols]
        present = F.lit(True)
        if nulls_equal:
            lowered = [F.coalesce(x, F.lit("NULL")) for x in lowered]
            shown = [F.coalesce(x, F.lit("NULL")) for x in shown]
        else:
            for c in cols:
                present = present & F.col(c).isNotNull()
        if table == "product_spec" and name == "model_or_serial":
            present = present & (F.col("spec_kind") != "FRAME")
        entries.append(F.when(present, F.struct(
            F.lit(name).alias("key_name"), F.concat_ws("|", *lowered).alias("k"),
            F.concat_ws("|", *shown).alias("shown"))))
    return F.filter(F.array(*entries), lambda x: x.isNotNull())


def repeated_keys(df: DataFrame, table: str, nulls_equal: bool = False) -> DataFrame:
    """Key values that two or more rows hold: ``key_name``, ``k``, ``occurrences``, and the range of spellings."""
    exploded = df.select(F.explode(_key_entries(df, table, nulls_equal)).alias("e")).select("e.*")
    return exploded.groupBy("key_name", "k").agg(
        F.count(F.lit(1)).alias("occurrences"), F.min("shown").alias("_lo"), F.max("shown").alias("_hi"),
    ).where(F.col("occurrences") > 1)


def _parents(db: Tables) -> dict[str, list[tuple[str, DataFrame | None, Column | None]]]:
    """Per child table: a referring column with its parent's keys, or with a condition on codes."""
    out: dict[str, list[tuple[str, DataFrame | None, Column | None]]] = {}
    for child, col, parent, pcol in REFERENCES:
        out.setdefault(child, []).append(
            (col, db[parent].select(F.col(pcol).alias(col)).distinct(), None))
    sales = db.shop_transactions.where(F.col("transaction_type_id") == 1).select(
        "transaction_id").distinct()
    out.setdefault("sale_item", []).append(("transaction_id", sales, None))
    out.setdefault("product", []).append(
        ("product_type_id", None, F.col("product_type_id").between(1, 4)))
    out.setdefault("shop_transactions", []).append(
        ("transaction_type_id", None, F.col("transaction_type_id").isin(1, 2)))
    return out


def _join_known(df: DataFrame, right: DataFrame, column: str) -> DataFrame:
    """Left join on a column that many rows may lack.

    Rows without a value match nothing. They are dealt out by a hash of the
    whole row, as all of them would meet in one task otherwise.
    """
    own = F.when(F.col(column).isNull(), F.xxhash64(*df.columns)).otherwise(F.xxhash64(column))
    return df.withColumn("_dealt", own).join(
        right.withColumn("_dealt", F.xxhash64(column)), [column, "_dealt"], "left").drop("_dealt")


def _with_missing(df: DataFrame, parents) -> DataFrame:
    """Add ``_missing``: the column and value of each reference without a parent."""
    columns, broken = df.columns, []
    for i, (col, keys, ok) in enumerate(parents):
        if keys is not None:
            flag = f"_has{i}"
            df = _join_known(df, keys.withColumn(flag, F.lit(True)), col)
            ok = F.col(flag).isNotNull()
        broken.append(F.when(F.col(col).isNotNull() & ~ok,
                             F.struct(F.lit(col).alias("column_name"),
                                      F.col(col).alias("missing_value"))))
    return df.select(*columns, F.filter(F.array(*broken), lambda x: x.isNotNull()).alias("_missing"))


def check_references(db: Tables) -> DataFrame:
    """Every stored row pointing at a parent that does not exist; NULL references pass.

    Each child table is read once: every parent's key set is left-joined on
    as a presence flag, and the broken references of a row are exploded from
    one array. Fixed code lists (product and transaction types) are checked
    in place.
    """
    parts = []
    for child, parents in _parents(db).items():
        df = db[child].select(F.col(key_column(child)).alias("row_key"), *{c for c, _, _ in parents})
        parts.append(_with_missing(df, parents).select(
            F.lit(child).alias("table_name"), "row_key", F.explode("_missing").alias("v"),
        ).select("table_name", "row_key", "v.column_name", "v.missing_value"))
    return _union(parts)


def check_prescription_required(db: Tables, baskets: DataFrame | None = None) -> DataFrame:
    """Baskets without a prescription that list a contact lens or lens product.

    Every entry counts, whatever its quantity; ids <= 0 and unknown products
    are ignored.
    """
    b = (db.baskets if baskets is None else baskets).dropDuplicates(["seq"])
    lines = basket_lines(db, b.where(F.col("prescription_id").isNull()))
    return lines.where(F.col("product_type_id").isin(3, 4)).groupBy("seq").agg(
        F.count(F.lit(1)).cast("int").alias("lens_entries"))


def check_prescription_owner(db: Tables, lines: DataFrame | None = None) -> DataFrame:
    """Sale lines whose prescription belongs to another customer than the transaction's."""
    li = (db.sale_item if lines is None else lines).dropDuplicates().where(
        F.col("prescription_id").isNotNull())
    tx = db.shop_transactions.select("transaction_id",
                                     F.col("customer_id").alias("transaction_customer_id"))
    rx = db.prescription.select("prescription_id",
                                F.col("customer_id").alias("prescription_customer_id"))
    return li.join(tx, "transaction_id").join(rx, "prescription_id").where(
        F.col("transaction_customer_id") != F.col("prescription_customer_id")).select(
        "transaction_id", "product_id", "prescription_id", "transaction_customer_id",
        "prescription_customer_id")


def audit(db: Tables) -> dict[str, DataFrame]:
    """The four stored-table checks by name."""
    return {"fields": check_fields(db), "unique": check_unique(db),
            "references": check_references(db), "rules": check_rules(db)}


def audit_summary(checks: dict[str, DataFrame]) -> DataFrame:
    """One row per check, table and rule with at least one violation."""
    parts = []
    for name, df in checks.items():
        rule = {"fields": "rule", "rules": "rule", "unique": "key_name",
                "references": "column_name"}[name]
        parts.append(df.groupBy("table_name", F.col(rule).alias("rule")).agg(
            F.count(F.lit(1)).alias("violations")).select(
            F.lit(name).alias("check_name"), "table_name", "rule", "violations"))
    return _union(parts)


# Stored tables, each after all tables it refers to.
PARENTS_FIRST = ("staff", "materials", "product", "customers", "prescription", "shop_transactions",
                 "product_spec", "product_materials", "sale_item", "payment")


def _row_faults(df: DataFrame, table: str, parents) -> DataFrame:
    """The rows with ``_row``, a number for each, and ``reason``: every check they fail, or NULL.

    ``df`` is materialised, so that its rows get the same numbers at each read.
    """
    columns = df.columns
    df = df.withColumn("_row", F.monotonically_increasing_id())
    checks = (field_checks(table, columns) if table in FIELD_TABLES else []) + _rule_checks().get(table, [])
    failed = F.array(*[F.when(bad, F.lit(f"{column}: {rule}")) for column, rule, bad in checks]) if checks \
        else F.array().cast("array<string>")
    # Few keys repeat, so only their rows are joined back.
    repeated = df.select("_row", F.explode(_key_entries(df, table)).alias("e")).select("_row", "e.*").join(
        repeated_keys(df, table).select("key_name", "k"), ["key_name", "k"], "left_semi")
    repeated = repeated.groupBy("_row").agg(F.array_sort(F.collect_set(F.concat("key_name", F.lit(": repeated")))).alias("_keys"))
    df = _with_missing(df, parents) if parents else df.withColumn("_missing", F.array())
    missing = F.transform("_missing", lambda m: F.concat(m["column_name"], F.lit(": missing"))) if parents \
        else F.array().cast("array<string>")
    return df.join(repeated, "_row", "left").select(*columns, "_row", F.nullif(F.concat_ws(
        ", ", failed, "_keys", missing), F.lit("")).alias("reason"))


def clean_tables(db: Tables) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Rows of every stored table that no check finds fault with, and the removed rows with a ``reason``.

    Identical rows are first reduced to one. A row is faulty if it fails a
    field, rule or reference check or shares a unique key with another. Rows
    that refer to removed ones go too; tables refer to each other in one
    direction only, so one pass from parents to children finds them all.
    """
    reduced = {t: cut_lineage(db[t].dropDuplicates()) for t in STORED_TABLES}
    stored = _parents(db.replace(**reduced))
    clean: dict[str, DataFrame] = {}
    removed: dict[str, DataFrame] = {}
    for t in PARENTS_FIRST:
        columns = reduced[t].columns
        marked = cut_lineage(_row_faults(reduced[t], t, stored.get(t, [])))
        faulty = marked.where("reason is not null").select(*columns, "reason", F.lit(False).alias("orphaned"))
        good = marked.where("reason is null").select(*columns)
        parents = _parents(db.replace(**reduced | clean)).get(t)
        if parents:
            checked = cut_lineage(_with_missing(good, parents))
            orphans = checked.where(F.size("_missing") > 0).select(
                *columns, F.concat_ws(", ", F.transform("_missing", lambda m: F.concat(m["column_name"], F.lit(": removed"))))
                .alias("reason"), F.lit(True).alias("orphaned"))
            good, faulty = checked.where(F.size("_missing") == 0).select(*columns), faulty.union(orphans)
        clean[t], removed[t] = good, faulty
    return clean, removed


def clean_report(db: Tables, removed: dict[str, DataFrame], clean: dict[str, DataFrame]) -> DataFrame:
    """Per table: rows stored, surplus copies, faulty and orphaned rows, and rows left."""
    parts = []
    for t in STORED_TABLES:
        gone = removed[t].agg(F.count_if(~F.col("orphaned")).alias("faulty_rows"), F.count_if("orphaned").alias("orphaned_rows"))
        parts.append(db[t].agg(F.count(F.lit(1)).alias("stored_rows")).crossJoin(gone).crossJoin(
            clean[t].agg(F.count(F.lit(1)).alias("clean_rows"))).select(
            F.lit(t).alias("table_name"), "stored_rows",
            (F.col("stored_rows") - F.col("faulty_rows") - F.col("orphaned_rows") - F.col("clean_rows")).alias("repeated_rows"),
            "faulty_rows", "orphaned_rows", "clean_rows"))
    return _union(parts)


def _marked(db: Tables, table: str, parents) -> DataFrame:
    """The table's rows with ``_bad`` (to be quarantined) and ``_repeats`` (shares a unique key).

    Of rows that share a key, one without other faults stays good. Identical
    rows are marked alike.
    """
    df = db[table]
    columns = df.columns
    checks = (field_checks(table, columns) if table in FIELD_TABLES else []) + \
        _rule_checks().get(table, [])
    bad = F.lit(False)
    for _, _, failed in checks:
        bad = bad | F.coalesce(failed, F.lit(False))
    if parents:
        df = _with_missing(df, parents)
        bad = bad | (F.size("_missing") > 0)
    df = df.select(*columns, bad.alias("_bad"), F.lit(False).alias("_repeats"),
                   F.xxhash64(*columns).alias("_row"))
    for name, key in UNIQUE_KEYS.get(table, []):
        # NULL in any part: nothing to compare
        value = F.concat(*[x for c in _compared(df, key) for x in (F.lit("|"), c)])
        if name == "model_or_serial":
            value = F.when(F.col("spec_kind") != "FRAME", value)
        df = df.withColumn("_key", value)
        first = df.where(F.col("_key").isNotNull()).groupBy("_key").agg(
            F.count(F.lit(1)).alias("_n"), F.min(F.struct("_bad", "_row")).alias("_first"),
        ).where(F.col("_n") > 1).drop("_n")
        held = F.col("_first").isNotNull()
        df = _join_known(df, first, "_key").select(
            *columns, (F.col("_bad") | (held & (F.col("_row") != F.col("_first._row")))).alias("_bad"),
            (F.col("_repeats") | held).alias("_repeats"), "_row")
    return df.drop("_row")


def quarantine(db: Tables) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Split every stored table into clean rows and quarantined rows.

    A row is quarantined when it fails a field, rule or reference check
    itself, or refers to a quarantined row; other rows with its key stay. Of
    rows that share a unique key, identical ones included, all but one are
    quarantined.
    """
    clean, bad = {}, {}
    for t in PARENTS_FIRST:
        columns = db[t].columns
        parents = _parents(db.replace(**clean))
        rows = cut_lineage(_marked(db, t, parents.get(t, [])))  # read four times
        copies = rows.where(~F.col("_bad") & F.col("_repeats")).groupBy(*columns).agg(
            F.count(F.lit(1)).cast("int").alias("_n"))
        surplus = copies.select(*columns, F.explode(F.array_repeat(F.lit(1), F.col("_n") - 1)))
        clean[t] = rows.where(~F.col("_bad") & ~F.col("_repeats")).select(*columns).union(
            copies.select(*columns))
        bad[t] = rows.where("_bad").select(*columns).union(surplus.select(*columns))
    return clean, bad


def check_fields_job(spark, source: str) -> DataFrame:
    return check_fields(load_db(spark, source))


def check_unique_job(spark, source: str) -> DataFrame:
    return check_unique(load_db(spark, source))


def check_references_job(spark, source: str) -> DataFrame:
    return check_references(load_db(spark, source))


def check_rules_job(spark, source: str) -> DataFrame:
    return check_rules(load_db(spark, source))


def check_prescription_required_job(spark, source: str) -> DataFrame:
    return check_prescription_required(load_db(spark, source))


def check_prescription_owner_job(spark, source: str) -> DataFrame:
    return check_prescription_owner(load_db(spark, source))
