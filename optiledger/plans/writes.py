"""Bulk write operators: sales, lines, stock, repairs and payments.

Each operator takes the current table bundle and a DataFrame of requests and
returns a :class:`WriteResult`: the new bundle (a new snapshot; inputs are
never changed), the operator's decisions or new rows, and the rejected
requests with a ``reason``. Requests carry a unique ``seq`` that gives their
order; replayed identical requests count once.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from optiledger.functions.exprs import dec, line_total, local_ts, tax_rate_for_type
from optiledger.operators.admission import ordered_admission
from optiledger.operators.ids import assign_ids
from optiledger.plans.ledger import basket_lines
from optiledger.sources.storage import cut_lineage
from optiledger.schema import MONEY, PAYMENT_MAX, PAYMENT_MIN, REPAIR_MAX, REPAIR_MIN, SCHEMAS
from optiledger.sources.tables import Tables


@dataclass
class WriteResult:
    db: Tables
    output: DataFrame
    rejected: DataFrame
    # New ledger rows by table, for ledgers stored by month.
    added: dict[str, DataFrame] = field(default_factory=dict)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select and cast the columns of a table's declared schema, NULL where absent."""
    cols = []
    for f in SCHEMAS[table].fields:
        c = F.col(f.name) if f.name in df.columns else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def reject(df: DataFrame, reasons: list[tuple[Column, str]]) -> DataFrame:
    """Add ``reason``: the first rule that fails, NULL when the row passes.

    A rule whose condition is NULL counts as failed, so rules on nullable
    columns that let NULL pass must say so (``coalesce(cond, False)``).
    """
    r = None
    for cond, text in reasons:
        c = F.coalesce(cond, F.lit(True))
        r = F.when(c, F.lit(text)) if r is None else r.when(c, F.lit(text))
    return df.withColumn("reason", r)


def _exists(df: DataFrame, col: str, parent: DataFrame, parent_col: str, flag: str) -> DataFrame:
    keys = parent.select(F.col(parent_col).alias(col)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, col, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def distinct_requests(requests: DataFrame, key: str = "seq") -> DataFrame:
    """Replays of a request (rows sharing its ``seq``) count once."""
    return requests.dropDuplicates([key])


# Sales ---------------------------------------------------------------------

def open_sales(db: Tables, requests: DataFrame) -> WriteResult:
    """Open a sale header (type 1, zero total and balance) per valid request.

    A request needs a customer and a staff member that exist. New
    transaction ids continue above the largest one, in seq order.
    """
    req = distinct_requests(requests).select("seq", "customer_id", "staff_id", "submitted_at")
    req = _exists(req, "customer_id", db.customers, "customer_id", "_cust")
    req = _exists(req, "staff_id", db.staff, "staff_id", "_staff")
    req = reject(req, [(F.col("customer_id").isNull() | ~F.col("_cust"), "unknown customer"),
                       (F.col("staff_id").isNull() | ~F.col("_staff"), "unknown staff")])
    ok = req.where(F.col("reason").isNull())
    headers = assign_ids(ok, [F.col("seq")], db.shop_transactions, "transaction_id",
                         "transaction_id").select(
        "seq", "transaction_id", "customer_id", "staff_id",
        F.col("submitted_at").alias("transaction_date"),
        dec("0").alias("total_amount"), dec("0").alias("remaining_balance"),
        F.lit(1).cast("long").alias("transaction_type_id"),
    )
    new_tx = db.shop_transactions.unionByName(conform(headers, "shop_transactions"))
    return WriteResult(db.replace(shop_transactions=new_tx), headers,
                       req.where(F.col("reason").isNotNull()).drop("_cust", "_staff"))


def price_sale_items(db: Tables, requests: DataFrame) -> WriteResult:
    """Price line requests at the product's current price and its type's tax rate.

    Requests are (transaction_id, product_id, quantity, prescription_id).
    Unknown transactions and products are rejected. A NULL price prices at
    0; tax is 10% for frames and sunglasses, else 20%. ``amount`` is the
    tax-inclusive price of the request, rounded to 4 decimals.
    """
    req = requests
    req = _exists(req, "transaction_id", db.shop_transactions, "transaction_id", "_tx")
    prod = db.product.select("product_id", F.col("price").alias("_price"), "product_type_id")
    req = req.join(prod, "product_id", "left")
    req = reject(req, [(~F.col("_tx"), "unknown transaction"),
                       (F.col("product_type_id").isNull(), "unknown product")])
    ok = req.where(F.col("reason").isNull()).withColumns({
        "unit_price": F.coalesce(F.col("_price"), F.lit(0)).cast(MONEY),
        "tax_rate": tax_rate_for_type(),
    })
    priced = ok.withColumn("amount", line_total()).select(
        *(["seq"] if "seq" in requests.columns else []),
        "transaction_id", "product_id", "quantity", "unit_price", "tax_rate",
        "prescription_id", "amount",
    )
    rejected = req.where(F.col("reason").isNotNull()).drop("_tx", "_price", "product_type_id")
    return WriteResult(db, priced, rejected)


def merge_sale_items(db: Tables, priced: DataFrame) -> WriteResult:
    """Merge priced requests into sale_item.

    A (transaction, product) pair that already has a line keeps its stored
    price, rate and prescription, and its quantity grows by the requested
    quantity (a NULL stored quantity stays NULL). A new pair becomes a new
    line with the first request's values. Identical repeated stored rows
    count once. The merge is one full outer join on the pair.
    """
    order = "seq" if "seq" in priced.columns else None
    first = (F.min_by(F.struct("unit_price", "tax_rate", "prescription_id"), F.col(order))
             if order else F.first(F.struct("unit_price", "tax_rate", "prescription_id")))
    adds = priced.groupBy("transaction_id", "product_id").agg(
        F.sum("quantity").alias("_add"), first.alias("_new"))
    stored = db.sale_item.dropDuplicates()
    merged = stored.join(adds, ["transaction_id", "product_id"], "full_outer")
    has_line = F.col("unit_price").isNotNull()
    out = merged.select(
        "transaction_id", "product_id",
        F.when(has_line, F.col("quantity") + F.coalesce(F.col("_add"), F.lit(0)))
        .otherwise(F.col("_add")).cast("int").alias("quantity"),
        F.when(has_line, F.col("unit_price")).otherwise(F.col("_new.unit_price")).alias("unit_price"),
        F.when(has_line, F.col("prescription_id")).otherwise(F.col("_new.prescription_id"))
        .alias("prescription_id"),
        F.when(has_line, F.col("tax_rate")).otherwise(F.col("_new.tax_rate")).alias("tax_rate"),
    )
    out = conform(out, "sale_item")
    return WriteResult(db.replace(sale_item=out), out, priced.limit(0))


def accumulate_totals(db: Tables, priced: DataFrame) -> WriteResult:
    """Add each priced request's amount to its transaction's total and balance.

    The header grows at the current price even where a merged line keeps an
    older one. Request amounts are summed per transaction before the join.
    """
    adds = priced.groupBy("transaction_id").agg(F.sum("amount").alias("_add"))
    tx = db.shop_transactions.join(adds, "transaction_id", "left")
    grow = F.coalesce(F.col("_add"), F.lit(0))
    out = tx.withColumns({
        "total_amount": (F.col("total_amount") + grow).cast(MONEY),
        "remaining_balance": (F.col("remaining_balance") + grow).cast(MONEY),
    })
    out = conform(out, "shop_transactions")
    return WriteResult(db.replace(shop_transactions=out), out, priced.limit(0))


def stock_changes(db: Tables, baskets: DataFrame) -> DataFrame:
    """Entries of distinct baskets that change stock: product > 0, quantity > 0."""
    return basket_lines(db, baskets).where(~F.col("skipped")).select(
        "seq", "position", "product_id", F.col("quantity").alias("delta"))


def apply_stock_deltas(db: Tables, changes: DataFrame, **admission) -> WriteResult:
    """Apply stock changes in (seq, position) order per product.

    A change is accepted when its delta is at most the stock left, which then
    falls by the delta; otherwise it is rejected and stock is unchanged.
    Changes of unknown products are rejected. ``stock_after`` is the stock
    left after each change (NULL for unknown products).
    """
    decided = ordered_admission(
        changes, db.product.select("product_id", "stock_quantity"), key="product_id",
        order=["seq", "position"], amount="delta", valid=F.col("delta") > 0,
        opening_amount="stock_quantity", scale=0, amount_type="int", after="stock_after",
        **admission,
    )
    decided = decided.select("seq", "position", "product_id", "delta", "accepted", "stock_after")
    used = decided.where("accepted").groupBy("product_id").agg(F.sum("delta").alias("_used"))
    prod = db.product.join(used, "product_id", "left").withColumn(
        "stock_quantity", (F.col("stock_quantity") - F.coalesce("_used", F.lit(0))).cast("int"))
    rejected = decided.where(~F.col("accepted")).withColumn(
        "reason", F.when(F.col("stock_after").isNull(), F.lit("unknown product"))
        .otherwise(F.lit("insufficient stock")))
    return WriteResult(db.replace(product=conform(prod, "product")), decided, rejected)


def checkout(db: Tables, baskets: DataFrame, entry_quantity_limit: int | None = None,
             **admission) -> WriteResult:
    """Whole sales from checkout forms.

    Baskets are validated whole before anything is written: a customer id
    that is NULL, <= 0 or unknown, an unknown staff member, no entry with a
    product id > 0, a lens product (type 3 or 4, whatever its quantity)
    without a prescription, or a prescription of another customer rejects
    the basket. Accepted baskets get new transaction ids in seq order. Their
    entries (product > 0, quantity > 0, NULL or missing quantity read as 1)
    are decided against stock in (seq, position) order; a rejected entry
    drops only its line. Accepted entries of one product merge into one
    line at the current price and its type's tax rate, stamped with the
    basket's prescription. Headers get total = balance = the sum of the
    lines' tax-inclusive amounts. ``entry_quantity_limit`` (opt-in, e.g.
    100) rejects a basket with an entry quantity above the limit, as a
    failed form validation would.
    """
    b = distinct_requests(baskets)
    entries = basket_lines(db, b)
    limit = entry_quantity_limit
    per_basket = entries.groupBy("seq").agg(
        F.count_if(F.col("product_id") > 0).alias("_products"),
        F.count_if(F.col("product_type_id").isin(3, 4)).alias("_lens"),
        F.count_if(F.lit(limit is not None) & (F.col("quantity") > F.lit(limit or 0)))
        .alias("_over"),
    )
    rx = db.prescription.select("prescription_id", F.col("customer_id").alias("_rx_customer"))
    v = b.join(per_basket, "seq", "left").join(rx, "prescription_id", "left")
    v = _exists(v, "customer_id", db.customers, "customer_id", "_cust")
    v = _exists(v, "staff_id", db.staff, "staff_id", "_staff")
    v = reject(v, [
        (F.col("customer_id").isNull() | (F.col("customer_id") <= 0) | ~F.col("_cust"),
         "unknown customer"),
        (F.col("staff_id").isNull() | ~F.col("_staff"), "unknown staff"),
        (F.coalesce(F.col("_products"), F.lit(0)) == 0, "no product"),
        (F.col("prescription_id").isNull() & (F.coalesce(F.col("_lens"), F.lit(0)) > 0),
         "prescription required"),
        (F.col("prescription_id").isNotNull()
         & (F.col("_rx_customer").isNull() | (F.col("_rx_customer") != F.col("customer_id"))),
         "prescription of another customer"),
        (F.coalesce(F.col("_over"), F.lit(0)) > 0, "quantity above limit"),
    ])
    v = cut_lineage(v)
    ok = v.where(F.col("reason").isNull()).select("seq", "customer_id", "staff_id",
                                                  "submitted_at", "prescription_id")
    headers = assign_ids(ok, [F.col("seq")], db.shop_transactions, "transaction_id",
                         "transaction_id")
    changes = entries.join(ok.select("seq"), "seq", "left_semi").where(~F.col("skipped")).select(
        "seq", "position", "product_id", F.col("quantity").alias("delta"))
    stock = apply_stock_deltas(db, changes, **admission)
    accepted_entries = stock.output.where("accepted")
    prod = db.product.select("product_id", "price", "product_type_id")
    lines = (
        accepted_entries.groupBy("seq", "product_id").agg(F.sum("delta").alias("quantity"))
        .join(prod, "product_id")
        .join(headers.select("seq", "transaction_id", "prescription_id"), "seq")
        .withColumns({"unit_price": F.coalesce(F.col("price"), F.lit(0)).cast(MONEY),
                      "tax_rate": tax_rate_for_type()})
        .withColumn("amount", line_total())
    )
    sums = lines.groupBy("seq").agg(F.count(F.lit(1)).cast("int").alias("line_count"),
                                    F.sum("amount").cast(MONEY).alias("_total"))
    new_headers = headers.join(sums, "seq", "left").select(
        "seq", "transaction_id", "customer_id", "staff_id",
        F.col("submitted_at").alias("transaction_date"),
        F.coalesce("_total", dec("0")).alias("total_amount"),
        F.coalesce("_total", dec("0")).alias("remaining_balance"),
        F.lit(1).cast("long").alias("transaction_type_id"),
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
    )
    added = {"shop_transactions": conform(new_headers, "shop_transactions"), "sale_item": conform(lines, "sale_item")}
    new_tx = db.shop_transactions.unionByName(added["shop_transactions"])
    new_items = db.sale_item.unionByName(added["sale_item"])
    out = v.select("seq", F.col("reason").isNull().alias("accepted")).join(
        new_headers.select("seq", "transaction_id", "line_count", "total_amount"), "seq", "left"
    ).select("seq", "accepted", "transaction_id",
             F.coalesce("line_count", F.lit(0)).alias("line_count"),
             F.coalesce("total_amount", dec("0")).alias("total_amount"))
    rejected_baskets = v.where(F.col("reason").isNotNull()).select(
        "seq", F.lit(None).cast("int").alias("position"),
        F.lit(None).cast("long").alias("product_id"), "reason")
    rejected_lines = stock.rejected.select("seq", "position", "product_id", "reason")
    new_db = stock.db.replace(shop_transactions=new_tx, sale_item=new_items)
    return WriteResult(new_db, out, rejected_baskets.unionByName(rejected_lines), added)


# Repairs -------------------------------------------------------------------

def create_repairs(db: Tables, requests: DataFrame, as_of: dt.datetime) -> WriteResult:
    """Book repairs: a type-2 header with total = balance = cost, status Pending.

    Requests are (seq, customer_id, staff_id, repair_description,
    repair_cost). Accepted when customer and staff exist, the cost lies in
    0.01..100,000 and the description has at most 255 characters.
    """
    req = distinct_requests(requests)
    req = _exists(req, "customer_id", db.customers, "customer_id", "_cust")
    req = _exists(req, "staff_id", db.staff, "staff_id", "_staff")
    cost = F.col("repair_cost")
    req = reject(req, [
        (~F.col("_cust"), "unknown customer"), (~F.col("_staff"), "unknown staff"),
        (cost.isNull() | (cost < dec(REPAIR_MIN)) | (cost > dec(REPAIR_MAX)), "cost out of range"),
        (F.coalesce(F.length("repair_description") > 255, F.lit(False)), "description too long"),
    ])
    ok = req.where(F.col("reason").isNull())
    rows = assign_ids(ok, [F.col("seq")], db.shop_transactions, "transaction_id",
                      "transaction_id").select(
        "seq", "transaction_id", "customer_id", "staff_id",
        local_ts(as_of).alias("transaction_date"),
        cost.cast(MONEY).alias("total_amount"), cost.cast(MONEY).alias("remaining_balance"),
        F.lit(2).cast("long").alias("transaction_type_id"), "repair_description",
        F.lit("Pending").alias("repair_status"),
    )
    added = {"shop_transactions": conform(rows, "shop_transactions")}
    new_tx = db.shop_transactions.unionByName(added["shop_transactions"])
    return WriteResult(db.replace(shop_transactions=new_tx), rows,
                       req.where(F.col("reason").isNotNull()).drop("_cust", "_staff"), added)


# Payments ------------------------------------------------------------------

def apply_payments(db: Tables, requests: DataFrame, **admission) -> WriteResult:
    """Decide payment requests per transaction in seq order.

    A request is rejected, consuming nothing, when its transaction is
    unknown, its amount is NULL or outside 0.01..1,000,000, or it exceeds the
    balance left at that point; otherwise the balance falls by the amount.
    ``balance_after`` is the balance after each request (NULL for unknown
    transactions).
    """
    req = distinct_requests(requests)
    amt = F.col("amount_paid")
    decided = ordered_admission(
        req, db.shop_transactions.select("transaction_id", "remaining_balance"),
        key="transaction_id", order=["seq"], amount="amount_paid",
        valid=amt.isNotNull() & (amt >= dec(PAYMENT_MIN)) & (amt <= dec(PAYMENT_MAX)),
        opening_amount="remaining_balance", scale=4, amount_type="decimal(19,4)",
        after="balance_after", **admission,
    )
    out = decided.select("seq", "transaction_id", "amount_paid", "accepted", "balance_after",
                         *[c for c in req.columns
                           if c not in ("seq", "transaction_id", "amount_paid")])
    used = out.where("accepted").groupBy("transaction_id").agg(F.sum("amount_paid").alias("_paid"))
    tx = db.shop_transactions.join(used, "transaction_id", "left").withColumn(
        "remaining_balance",
        (F.col("remaining_balance") - F.coalesce("_paid", F.lit(0))).cast(MONEY))
    rejected = out.where(~F.col("accepted")).withColumn(
        "reason",
        F.when(F.col("balance_after").isNull(), F.lit("unknown transaction"))
        .when(amt.isNull() | (amt < dec(PAYMENT_MIN)) | (amt > dec(PAYMENT_MAX)),
              F.lit("amount out of range"))
        .otherwise(F.lit("above balance")))
    return WriteResult(db.replace(shop_transactions=conform(tx, "shop_transactions")), out,
                       rejected)


def record_payments(db: Tables, requests: DataFrame, **admission) -> WriteResult:
    """Append the payments that :func:`apply_payments` accepts.

    Accepted requests get payment ids above the largest, in seq order. A
    'Cash' payment (any case) keeps who received it, a 'CreditCard' one the
    card owner; any other or NULL type keeps neither.
    """
    decided = apply_payments(db, requests, **admission)
    acc = decided.output.where("accepted")
    ptype = F.lower(F.col("payment_type"))
    rows = assign_ids(acc, [F.col("seq")], db.payment, "payment_id", "payment_id").select(
        "payment_id", "seq", "transaction_id", F.col("requested_at").alias("payment_date"),
        "amount_paid", "payment_type",
        F.when(ptype == "cash", F.col("received_by")).alias("received_by"),
        F.when(ptype == "creditcard", F.col("card_owner")).alias("card_owner"),
    )
    new_pay = db.payment.unionByName(conform(rows, "payment"))
    return WriteResult(decided.db.replace(payment=new_pay), rows, decided.rejected)
