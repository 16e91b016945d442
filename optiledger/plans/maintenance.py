"""Bulk maintenance of the catalog, customers, staff and prescriptions.

Requests carry a unique ``seq``. Upserts replace whole rows with a
``left_anti`` + ``unionByName`` on the key; a request that collides with a
stored row or an earlier request is rejected with a ``reason``. New rows get
ids above the table's largest id, in seq order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optiledger.functions.exprs import blank, dec, local_ts
from optiledger.operators.claims import rejected_claims
from optiledger.operators.ids import assign_ids
from optiledger.plans.catalog import KINDS
from optiledger.plans.people import may_prescribe
from optiledger.plans.writes import WriteResult, _exists, conform, distinct_requests, reject
from optiledger.schema import AXIS_MAX, AXIS_MIN, CYLINDER_LIMIT, SPHERE_LIMIT
from optiledger.sources.storage import cut_lineage
from optiledger.sources.tables import Tables

EMAIL_SHAPE = r"^[^@]+@[^@]+$"

# Spec kind of each product type code.
KIND_OF_TYPE = {i + 1: k for i, k in enumerate(KINDS)}


def spec_kind(c: str | Column = "product_type_id") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    out = None
    for code, kind in KIND_OF_TYPE.items():
        out = F.when(c == code, F.lit(kind)) if out is None else out.when(c == code, F.lit(kind))
    return out


def too_long(c: str, limit: int) -> Column:
    return F.coalesce(F.length(c) > limit, F.lit(False))


def bad_email(c: str) -> Column:
    return F.col(c).isNotNull() & ~F.col(c).rlike(EMAIL_SHAPE)


def measurements_out_of_range() -> Column:
    """Any non-NULL sphere outside +-20, cylinder outside +-10 or axis outside 0-180."""
    bad = F.lit(False)
    for side in ("right", "left"):
        sph, cyl, ax = (F.col(f"{side}_{m}") for m in ("sph", "cyl", "ax"))
        bad = bad | F.coalesce(F.abs(sph) > F.lit(int(SPHERE_LIMIT)), F.lit(False))
        bad = bad | F.coalesce(F.abs(cyl) > F.lit(int(CYLINDER_LIMIT)), F.lit(False))
        bad = bad | F.coalesce((ax < AXIS_MIN) | (ax > AXIS_MAX), F.lit(False))
    return bad


def last_per_key(df: DataFrame, key: list[str], order: str = "seq") -> DataFrame:
    """The latest request per key: later requests overwrite earlier ones.

    A grouped max (combined map-side) joined back on (key, seq), so a key
    with many requests never sits in one window partition.
    """
    last = df.groupBy(*key).agg(F.max(order).alias(order))
    return df.join(last, [*key, order], "left_semi")


def first_claim(df: DataFrame, value: Column, owner: str, name: str) -> DataFrame:
    """Flag rows whose ``value`` an earlier-seq request for another owner already holds.

    The first claim per value is a grouped aggregate (combined map-side, so a
    value shared by many requests costs no single task), joined back.
    """
    firsts = df.where(value.isNotNull()).groupBy(value.alias("_v")).agg(
        F.min_by(F.col(owner), F.col("seq")).alias("_fo"), F.min("seq").alias("_fs"))
    out = df.join(firsts, value == F.col("_v"), "left")
    taken = (F.col("_fs") < F.col("seq")) & ~F.coalesce(F.col("_fo") == F.col(owner), F.lit(False))
    return out.withColumn(name, F.coalesce(taken, F.lit(False))).drop("_v", "_fo", "_fs")


# Products ------------------------------------------------------------------

def add_products(db: Tables, requests: DataFrame) -> WriteResult:
    """Add products, the subtype row of their type and an optional material link.

    Accepted when the brand is non-blank and at most 50 characters, stock is
    >= 0, the price NULL or >= 0, the type 1-4 and a model or serial is
    given. The material link is kept only for frames and sunglasses.
    """
    req = distinct_requests(requests)
    t = F.col("product_type_id")
    req = reject(req, [
        (blank("brand") | too_long("brand", 50), "invalid brand"),
        (F.col("stock_quantity").isNull() | (F.col("stock_quantity") < 0), "negative stock"),
        (F.coalesce(F.col("price") < 0, F.lit(False)), "negative price"),
        (t.isNull() | ~t.between(1, 4), "unknown type"),
        (F.col("model_or_serial").isNull(), "model or serial required"),
    ])
    ok = assign_ids(req.where(F.col("reason").isNull()), [F.col("seq")], db.product,
                    "product_id", "product_id").withColumn("spec_kind", spec_kind())
    ok = ok.withColumn("material_id", F.when(t.isin(1, 2), F.col("material_id")))
    out = ok.select("seq", "product_id", "spec_kind", "model_or_serial", "material_id")
    links = assign_ids(ok.where(F.col("material_id").isNotNull()), [F.col("seq")],
                       db.product_materials, "id", "id")
    new_db = db.replace(
        product=db.product.unionByName(conform(ok, "product")),
        product_spec=db.product_spec.unionByName(conform(ok, "product_spec")),
        product_materials=db.product_materials.unionByName(conform(links, "product_materials")),
    )
    return WriteResult(new_db, out, req.where(F.col("reason").isNotNull()))


def update_products(db: Tables, requests: DataFrame) -> WriteResult:
    """Overwrite products and upsert the subtype row of their (new) type.

    Rejected: unknown product, negative stock, blank brand. The latest
    request per product wins. The spec row of the new type's kind is
    inserted or replaced; a row of the old kind stays. A product whose new
    type is a contact lens or lens loses all its material links.
    """
    req = distinct_requests(requests)
    req = _exists(req, "product_id", db.product, "product_id", "_known")
    req = reject(req, [(~F.col("_known"), "unknown product"),
                       (F.col("stock_quantity").isNull() | (F.col("stock_quantity") < 0),
                        "negative stock"),
                       (blank("brand"), "invalid brand")])
    ok = last_per_key(req.where(F.col("reason").isNull()), ["product_id"])
    ok = ok.withColumn("spec_kind", spec_kind())
    products = db.product.join(ok.select("product_id"), "product_id", "left_anti").unionByName(
        conform(ok, "product"))
    specs = db.product_spec.join(ok.select("product_id", "spec_kind"),
                                 ["product_id", "spec_kind"], "left_anti").unionByName(
        conform(ok, "product_spec"))
    lens = ok.where(F.col("product_type_id").isin(3, 4)).select("product_id")
    links = db.product_materials.join(lens, "product_id", "left_anti")
    new_db = db.replace(product=products, product_spec=specs, product_materials=links)
    return WriteResult(new_db, products, req.where(F.col("reason").isNotNull()).drop("_known"))


def upsert_product_materials(db: Tables, requests: DataFrame) -> WriteResult:
    """Set the component part of (product, material) links, or insert the link.

    Requests apply in seq order without a type check. A pair with stored
    links has the part set on all of them (NULL included); a pair without
    one gets a single new link, and later requests for the pair update it.
    So each pair ends with its latest request's part.
    """
    req = distinct_requests(requests)
    pair = ["product_id", "material_id"]
    agg = req.groupBy(*pair).agg(
        F.max_by("component_part", "seq").alias("_part"), F.min("seq").alias("seq"))
    stored = db.product_materials
    updated = stored.join(agg, pair, "left").withColumn(
        "component_part",
        F.when(F.col("seq").isNotNull(), F.col("_part")).otherwise(F.col("component_part")))
    fresh = agg.join(stored.select(*pair).distinct(), pair, "left_anti")
    fresh = assign_ids(fresh, [F.col("seq")], stored, "id", "id").withColumn(
        "component_part", F.col("_part"))
    out = conform(updated, "product_materials").unionByName(conform(fresh, "product_materials"))
    return WriteResult(db.replace(product_materials=out), out, req.limit(0))


def replace_product_materials(db: Tables, requests: DataFrame) -> WriteResult:
    """Replace all links of frames and sunglasses from two comma-separated lists.

    Entries are trimmed; blank material ids are dropped before positions are
    counted; the nth kept id gets the nth part, or NULL. Repeated ids stay.
    An empty list clears the product's links. Other products are rejected.
    The latest request per product wins.
    """
    req = distinct_requests(requests)
    types = db.product.select("product_id", "product_type_id")
    req = req.join(types, "product_id", "left")
    req = reject(req, [(F.col("product_type_id").isNull(), "unknown product"),
                       (~F.col("product_type_id").isin(1, 2), "not a frame or sunglasses")])
    ok = last_per_key(req.where(F.col("reason").isNull()), ["product_id"])
    ids = F.filter(F.transform(F.split(F.coalesce("material_ids", F.lit("")), ","), lambda x: F.trim(x)),
                   lambda x: x != "")
    parts = F.transform(F.split(F.col("component_parts"), ","), lambda x: F.trim(x))
    new = ok.select("seq", "product_id", F.posexplode(ids).alias("_pos", "_mid"),
                    parts.alias("_parts"))
    new = new.select(
        "seq", "_pos", "product_id", F.col("_mid").cast("long").alias("material_id"),
        F.get(F.col("_parts"), F.col("_pos")).alias("component_part"))
    new = assign_ids(new, [F.col("seq"), F.col("_pos")], db.product_materials, "id", "id")
    kept = db.product_materials.join(ok.select("product_id"), "product_id", "left_anti")
    out = kept.unionByName(conform(new, "product_materials"))
    return WriteResult(db.replace(product_materials=out), out,
                       req.where(F.col("reason").isNotNull()).drop("product_type_id"))


# Materials -----------------------------------------------------------------

def upsert_materials(db: Tables, requests: DataFrame) -> WriteResult:
    """Insert or rename materials; names are trimmed, non-blank and unique.

    Requests are (seq, material_id or NULL for an insert, material_name,
    description). A name may not equal, ignoring case, another material's
    name after the batch; the earliest request wins a collision, and a
    stored material that no request renames keeps its name.
    """
    req = distinct_requests(requests).withColumn("material_name", F.trim("material_name"))
    req = reject(req, [(F.col("material_name") == "", "blank name"),
                       (too_long("material_name", 50), "name too long")])
    valid = req.where(F.col("reason").isNull())
    # A material whose rename is rejected keeps its name, which may clash in turn.
    renamed = cut_lineage(valid.where(F.col("material_id").isNotNull()).select("material_id"))
    while True:
        cand = _material_claims(db, valid, renamed)
        kept = cand.where(F.col("reason").isNotNull()).join(renamed, "material_id", "left_semi").select("material_id")
        left = cut_lineage(renamed.join(kept, "material_id", "left_anti"))
        if left.count() == renamed.count():
            break
        renamed = left
    accepted = cand.where(F.col("reason").isNull())
    updates = accepted.where(F.col("material_id").isNotNull())
    inserts = assign_ids(accepted.where(F.col("material_id").isNull()).drop("material_id"),
                         [F.col("seq")], db.materials, "material_id", "material_id")
    out = db.materials.join(updates.select("material_id"), "material_id", "left_anti") \
        .unionByName(conform(updates, "materials")).unionByName(conform(inserts, "materials"))
    rejected = req.where(F.col("reason").isNotNull()).unionByName(
        cand.where(F.col("reason").isNotNull()).select(*req.columns))
    return WriteResult(db.replace(materials=out), out, rejected)


def _material_claims(db: Tables, valid: DataFrame, renamed: DataFrame) -> DataFrame:
    """Requests with a ``reason`` where their name is taken, if the materials in ``renamed`` give theirs up."""
    untouched = db.materials.join(renamed, "material_id", "left_anti").select(
        F.lower("material_name").alias("_lname"), F.col("material_id").alias("_holder"))
    untouched = untouched.groupBy("_lname").agg(F.min("_holder").alias("_holder"))
    cand = valid.withColumn("_lname", F.lower("material_name")).join(untouched, "_lname", "left")
    cand = first_claim(cand.withColumn("_owner", F.coalesce(F.col("material_id"), -F.col("seq"))),
                       F.col("_lname"), "_owner", "_taken")
    return cand.withColumn("reason", F.when(
        (F.col("_holder").isNotNull() & ~F.coalesce(F.col("_holder") == F.col("material_id"),
                                                     F.lit(False)))
        | F.col("_taken"), F.lit("name in use")))


# Customers and staff -------------------------------------------------------

def upsert_customers(db: Tables, requests: DataFrame) -> WriteResult:
    """Insert new customers (no id) or overwrite all six fields of existing ones.

    Rejected: a blank name or national id, a field over its length limit, a
    malformed e-mail, an unknown registering staff member, an unknown id, or
    a national id or e-mail (ignoring case) held by another customer or by
    an earlier request.
    """
    req = distinct_requests(requests)
    req = _exists(req, "registered_by_staff_id", db.staff, "staff_id", "_staff")
    req = req.join(db.customers.select("customer_id").withColumn("_known", F.lit(True)),
                   "customer_id", "left")
    owner = F.coalesce(F.col("customer_id"), -F.col("seq"))
    req = req.withColumn("_owner", owner)
    stored = db.customers
    nid_holders = stored.select(F.lower("national_id").alias("_nid"),
                                F.col("customer_id").alias("_nid_holder"))
    mail_holders = stored.where(F.col("mail_address").isNotNull()).select(
        F.lower("mail_address").alias("_mail"), F.col("customer_id").alias("_mail_holder"))
    req = req.withColumn("_nid", F.lower("national_id")).withColumn(
        "_mail", F.lower("mail_address"))
    nid_clash = req.join(nid_holders, "_nid").where(
        F.col("_nid_holder") != F.col("_owner")).select("seq").distinct().withColumn(
        "_nid_other", F.lit(True))
    mail_clash = req.join(mail_holders, "_mail").where(
        F.col("_mail_holder") != F.col("_owner")).select("seq").distinct().withColumn(
        "_mail_other", F.lit(True))
    req = req.join(nid_clash, "seq", "left").join(mail_clash, "seq", "left")
    req = first_claim(req, F.col("_nid"), "_owner", "_nid_taken")
    req = first_claim(req, F.col("_mail"), "_owner", "_mail_taken")
    req = reject(req, [
        (F.col("customer_id").isNotNull() & F.col("_known").isNull(), "unknown customer"),
        (blank("first_name") | blank("last_name") | blank("national_id"), "required field"),
        (too_long("first_name", 50) | too_long("last_name", 50) | too_long("national_id", 20)
         | too_long("mail_address", 100) | too_long("insurance_info", 100), "too long"),
        (bad_email("mail_address"), "invalid e-mail"),
        (~F.col("_staff"), "unknown staff"),
        (F.col("_nid_other").isNotNull() | F.col("_nid_taken"), "national id in use"),
        (F.col("_mail_other").isNotNull() | F.col("_mail_taken"), "e-mail in use"),
    ])
    cols = [f.name for f in db.customers.schema.fields]
    ok = req.where(F.col("reason").isNull())
    updates = last_per_key(ok.where(F.col("customer_id").isNotNull()), ["customer_id"])
    inserts = assign_ids(ok.where(F.col("customer_id").isNull()).drop("customer_id"),
                         [F.col("seq")], db.customers, "customer_id", "customer_id")
    out = stored.join(updates.select("customer_id"), "customer_id", "left_anti") \
        .unionByName(updates.select(*cols)).unionByName(inserts.select(*cols))
    rejected = req.where(F.col("reason").isNotNull()).select(*requests.columns, "reason")
    return WriteResult(db.replace(customers=out), out, rejected)


def upsert_staff(db: Tables, requests: DataFrame) -> WriteResult:
    """Insert new staff (no id) or overwrite the eight editable fields of existing members.

    New members get no credentials. Rejected: unknown id, a required field (names, e-mail, salary, start
    date) NULL or blank, a field over its length limit, a malformed e-mail,
    a negative salary, or an e-mail or phone (ignoring case) held by another
    member or an earlier accepted request. Credentials and last login never
    change. ``added`` holds the new members with their ``seq``.
    """
    req = distinct_requests(requests)
    stored = db.staff
    req = req.join(stored.select("staff_id", "has_credentials", "last_login_date"),
                   "staff_id", "left").withColumn("_known", F.col("has_credentials").isNotNull())
    mail_h = stored.select(F.lower("email").alias("_mail"), F.col("staff_id").alias("_mh"))
    phone_h = stored.where(F.col("phone_number").isNotNull()).select(
        F.lower("phone_number").alias("_phone"), F.col("staff_id").alias("_ph"))
    req = req.withColumn("_mail", F.lower("email")).withColumn("_phone", F.lower("phone_number"))
    mc = req.join(mail_h, "_mail").where(~F.col("_mh").eqNullSafe(F.col("staff_id"))).select(
        "seq").distinct().withColumn("_mail_other", F.lit(True))
    pc = req.join(phone_h, "_phone").where(~F.col("_ph").eqNullSafe(F.col("staff_id"))).select(
        "seq").distinct().withColumn("_phone_other", F.lit(True))
    req = req.join(mc, "seq", "left").join(pc, "seq", "left")
    req = reject(req, [
        (F.col("staff_id").isNotNull() & ~F.col("_known"), "unknown staff"),
        (blank("first_name") | blank("last_name") | blank("email") | F.col("salary").isNull()
         | F.col("job_start_date").isNull(), "required field"),
        (too_long("first_name", 50) | too_long("last_name", 50) | too_long("email", 100)
         | too_long("position", 50) | too_long("phone_number", 15), "too long"),
        (bad_email("email"), "invalid e-mail"),
        (F.col("salary") < 0, "negative salary"),
        (F.col("_mail_other").isNotNull(), "e-mail in use"),
        (F.col("_phone_other").isNotNull(), "phone in use"),
    ])
    req = cut_lineage(req)
    claims = req.where(F.col("reason").isNull()).select(
        "seq", F.coalesce("staff_id", -F.col("seq") - 1).alias("owner"),
        F.explode(F.array(F.concat(F.lit("e-mail "), "_mail"), F.concat(F.lit("phone "), "_phone"))).alias("value"))
    late = rejected_claims(claims).withColumn("_late", F.lit("e-mail or phone of an earlier request"))
    req = req.join(late, "seq", "left").withColumn("reason", F.coalesce("reason", "_late"))
    cols = [f.name for f in stored.schema.fields]
    valid = req.where(F.col("reason").isNull())
    ok = last_per_key(valid.where(F.col("staff_id").isNotNull()), ["staff_id"])
    new = assign_ids(valid.where(F.col("staff_id").isNull()).drop("staff_id"), [F.col("seq")],
                     stored, "staff_id", "staff_id").withColumns(
        {"has_credentials": F.lit(False), "last_login_date": F.lit(None).cast("timestamp_ntz")}).select("seq", *cols)
    out = stored.join(ok.select("staff_id"), "staff_id", "left_anti").unionByName(
        conform(ok, "staff").select(*cols)).unionByName(conform(new, "staff").select(*cols))
    rejected = req.where(F.col("reason").isNotNull()).select(*requests.columns, "reason")
    return WriteResult(db.replace(staff=out), out, rejected, {"staff": new})


def insert_if_absent(target: DataFrame, rows: DataFrame, key: str, id_col: str,
                     order: str = "seq") -> tuple[DataFrame, DataFrame]:
    """Idempotent load on a natural key compared ignoring case.

    A row is inserted when neither a stored row nor an earlier offered row
    has the same key; inserted rows get ids above every existing id in offer
    order. Returns (table afterwards, inserted rows). Offering the same rows
    again inserts nothing.
    """
    lk = F.lower(F.col(key))
    present = target.select(lk.alias("_k")).distinct()
    fresh = rows.withColumn("_k", lk).join(present, "_k", "left_anti")
    first = fresh.groupBy("_k").agg(F.min(order).alias(order))
    fresh = fresh.join(first, ["_k", order], "left_semi").drop("_k")
    inserted = assign_ids(fresh.drop(id_col) if id_col in fresh.columns else fresh,
                          [F.col(order)], target, id_col, id_col)
    cols = target.columns
    for c in cols:
        if c not in inserted.columns:
            inserted = inserted.withColumn(c, F.lit(None).cast(target.schema[c].dataType))
    return target.unionByName(inserted.select(*cols)), inserted.select(*cols)


# Prescriptions -------------------------------------------------------------

MEASUREMENTS = ["right_sph", "right_cyl", "right_ax", "left_sph", "left_cyl", "left_ax"]


def _author_allowed(db: Tables, req: DataFrame) -> DataFrame:
    allowed = db.staff.where(may_prescribe(F.col("position"))).select(
        F.col("staff_id").alias("author")).withColumn("_may", F.lit(True))
    return req.join(allowed, "author", "left").withColumn(
        "_may", F.coalesce(F.col("_may"), F.lit(False)))


def add_prescriptions(db: Tables, requests: DataFrame) -> WriteResult:
    """Add prescriptions written by staff allowed to prescribe.

    Requests are (seq, author, customer_id, date_of_prescription,
    doctor_name, six measurements). The examiner of the new row is always
    the author. Output: seq, accepted, reason, new_prescription_id.
    """
    req = _author_allowed(db, distinct_requests(requests))
    req = _exists(req, "customer_id", db.customers, "customer_id", "_cust")
    req = reject(req, [(~F.col("_may"), "author may not prescribe"),
                       (~F.col("_cust"), "unknown customer"),
                       (measurements_out_of_range(), "measurement out of range")])
    ok = assign_ids(req.where(F.col("reason").isNull()), [F.col("seq")], db.prescription,
                    "prescription_id", "prescription_id").withColumn("staff_id", F.col("author"))
    out = req.select("seq", F.col("reason").isNull().alias("accepted"), "reason").join(
        ok.select("seq", F.col("prescription_id").alias("new_prescription_id")), "seq", "left")
    new_db = db.replace(prescription=db.prescription.unionByName(conform(ok, "prescription")))
    return WriteResult(new_db, out, req.where(F.col("reason").isNotNull()))


def amend_prescriptions(db: Tables, requests: DataFrame) -> WriteResult:
    """Replace the six measurements of existing prescriptions.

    Only staff allowed to prescribe may amend; values must be in range. The
    latest request per prescription wins; every other column stays.
    """
    req = _author_allowed(db, distinct_requests(requests))
    req = _exists(req, "prescription_id", db.prescription, "prescription_id", "_known")
    req = reject(req, [(~F.col("_known"), "unknown prescription"),
                       (~F.col("_may"), "author may not prescribe"),
                       (measurements_out_of_range(), "measurement out of range")])
    ok = last_per_key(req.where(F.col("reason").isNull()), ["prescription_id"]).select(
        "prescription_id", *[F.col(m).alias(f"_new_{m}") for m in MEASUREMENTS],
        F.lit(True).alias("_hit"))
    rx = db.prescription.join(ok, "prescription_id", "left")
    out = rx.select(*[
        (F.when(F.col("_hit"), F.col(f"_new_{c}")).otherwise(F.col(c)) if c in MEASUREMENTS
         else F.col(c)).alias(c)
        for c in db.prescription.columns])
    out = conform(out, "prescription")
    return WriteResult(db.replace(prescription=out), out, req.where(F.col("reason").isNotNull()))


# Defaults ------------------------------------------------------------------

def table_defaults(as_of: dt.datetime) -> dict[str, dict[str, Column]]:
    """Column defaults applied to omitted columns of incoming rows."""
    now = local_ts(as_of)
    return {
        "product": {"stock_quantity": F.lit(0)},
        "shop_transactions": {"total_amount": dec("0"), "remaining_balance": dec("0"),
                              "transaction_date": now, "is_e_invoice": F.lit(True),
                              "invoice_status": F.lit("ISSUED")},
        "sale_item": {"quantity": F.lit(1), "tax_rate": dec("20.00", 5, 2)},
        "payment": {"payment_date": now},
    }


def apply_defaults(df: DataFrame, table: str, as_of: dt.datetime) -> DataFrame:
    """Add omitted columns with the table's defaults; explicit NULLs stay NULL.

    Only columns absent from ``df`` are filled. Columns are returned as
    given, followed by the filled ones, each cast to its declared type.
    """
    from optiledger.schema import SCHEMAS

    types = {f.name: f.dataType for f in SCHEMAS[table].fields}
    defaults = table_defaults(as_of).get(table, {})
    added = {c: v.cast(types[c]) for c, v in defaults.items() if c not in df.columns}
    return df.withColumns(added)
