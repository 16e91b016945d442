"""Ordered admission equals a sequential fold, on every path."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from optiledger.plans import writes
from optiledger.sources.tables import load_db


def brute_fold(requests, opening):
    """Decide (key, seq, amount) rows one by one in seq order."""
    left = dict(opening)
    out = {}
    for key, seq, amount in sorted(requests, key=lambda r: r[1]):
        if key not in left:
            out[seq] = (False, None)
            continue
        ok = amount is not None and 0 < amount <= left[key]
        if ok:
            left[key] -= amount
        out[seq] = (ok, left[key])
    return out


def test_payments_match_the_sequential_fold(spark, sf001):
    db = load_db(spark, sf001)
    reqs = db.payment_requests.dropDuplicates(["seq"]).select(
        "transaction_id", "seq", "amount_paid").collect()
    balances = {r[0]: r[1] for r in
                db.shop_transactions.select("transaction_id", "remaining_balance").collect()}
    expected = {}
    left = dict(balances)
    for t, seq, a in sorted(reqs, key=lambda r: r[1]):
        if t not in left:
            expected[seq] = (False, None)
            continue
        ok = a is not None and Decimal("0.01") <= a <= Decimal("1000000") and a <= left[t]
        if ok:
            left[t] -= a
        expected[seq] = (ok, left[t])
    for hot in (100_000, 2):
        out = writes.apply_payments(db, db.payment_requests, hot_threshold=hot).output
        got = {r.seq: (r.accepted, r.balance_after) for r in out.collect()}
        assert got == expected


def test_running_sum_would_be_wrong_here(spark, sf001):
    """The data holds requests that a plain running sum decides differently."""
    db = load_db(spark, sf001)
    out = writes.apply_payments(db, db.payment_requests).output
    rejected_then_accepted = out.where("accepted").join(
        out.where("not accepted").select("transaction_id", F.col("seq").alias("s2")),
        "transaction_id").where(F.col("s2") < F.col("seq"))
    assert rejected_then_accepted.count() > 0
