"""Report dates.

Operators never read the clock: every report takes an explicit ``as_of``.
Nightly jobs that run over a whole ledger derive it from the data instead:
the ledger is closed at the midnight after its latest transaction or
payment, and reports of that run are as of that moment.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from optiledger.sources.tables import Tables


def ledger_span(db: Tables) -> tuple[dt.datetime, dt.datetime]:
    """(earliest ledger timestamp, ledger close) from one aggregate over both tables.

    The close is the midnight after the latest transaction or payment.
    One global min and max per table; no rows move.
    """
    span = (
        db.shop_transactions.select(F.col("transaction_date").alias("t"))
        .unionByName(db.payment.select(F.col("payment_date").alias("t")))
        .agg(F.min("t").alias("first"), F.max("t").alias("last"))
        .first()
    )
    if span["last"] is None:
        raise ValueError("the ledger holds no dated transaction or payment")
    close = dt.datetime.combine(span["last"].date() + dt.timedelta(days=1), dt.time())
    return span["first"], close


def ledger_close(db: Tables) -> dt.datetime:
    """The midnight after the latest transaction or payment timestamp."""
    return ledger_span(db)[1]


def add_months(day: dt.date, months: int) -> dt.date:
    """Calendar month arithmetic, clamping the day to the month's length."""
    y, m = divmod(day.month - 1 + months, 12)
    year, month = day.year + y, m + 1
    last = (dt.date(year + (month == 12), month % 12 + 1, 1) - dt.timedelta(days=1)).day
    return dt.date(year, month, min(day.day, last))


def shift_months(ts: dt.datetime, months: int) -> dt.datetime:
    """A timestamp moved by calendar months, keeping the time of day."""
    return dt.datetime.combine(add_months(ts.date(), months), ts.time())


def previous_month(as_of: dt.datetime) -> tuple[dt.date, dt.date]:
    """The month before ``as_of``, as (start day, end day) with end = as_of's day."""
    end = as_of.date()
    return add_months(end, -1), end


def days_between(start: dt.date, end: dt.date) -> list[dt.date]:
    """Every day from start to end inclusive."""
    return [start + dt.timedelta(days=i) for i in range((end - start).days + 1)]


def months_between(start: dt.date, end: dt.date) -> list[tuple[int, int]]:
    """Every (year, month) from start's month to end's month inclusive."""
    out = []
    y, m = start.year, start.month
    while (y, m) <= (end.year, end.month):
        out.append((y, m))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
