"""Column expressions shared by the queries: money, names, codes and labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Money never passes through floating point.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from optiledger.schema import (
    DEFAULT_TAX_RATE, MONEY, PRODUCT_TYPES, RATE, SUM_MONEY, TAX_RATE_BY_TYPE,
    TRANSACTION_TYPES,
)



def _cent() -> Column:
    return F.lit(Decimal("0.01"))


def _hundred() -> Column:
    return F.lit(Decimal("100.00"))


def local_ts(value) -> Column:
    """A shop-time timestamp literal (``timestamp_ntz``), independent of any time zone.

    Built from text, so neither the Python process's zone nor the session's
    zone shifts it when it is compared with zone-less columns.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec(value: str, precision: int = 19, scale: int = 4) -> Column:
    """A decimal literal of a fixed type."""
    return F.lit(Decimal(value)).cast(f"decimal({precision},{scale})")


def zero_money() -> Column:
    return dec("0", 38, 4)


def money_sum(c: str | Column) -> Column:
    """Exact sum as ``decimal(38,4)``; 0 rather than NULL over no rows."""
    return F.coalesce(F.sum(col(c)), F.lit(0)).cast(SUM_MONEY)


def full_name(prefix: str = "") -> Column:
    """First name, a space, last name, as stored."""
    return F.concat(F.col(f"{prefix}first_name"), F.lit(" "), F.col(f"{prefix}last_name"))


def code_name(c: str | Column, names: dict[int, str]) -> Column:
    """Map a small integer code to its name; NULL for unknown codes."""
    c = col(c)
    out = None
    for code, name in names.items():
        out = F.when(c == code, F.lit(name)) if out is None else out.when(c == code, F.lit(name))
    return out


def product_type_name(c: str | Column = "product_type_id") -> Column:
    return code_name(c, PRODUCT_TYPES)


def transaction_type_name(c: str | Column = "transaction_type_id") -> Column:
    return code_name(c, TRANSACTION_TYPES)


def tax_rate_for_type(c: str | Column = "product_type_id") -> Column:
    """Tax rate of a newly priced line: 10% for frames and sunglasses, else 20%."""
    c = col(c)
    out = F.lit(Decimal(DEFAULT_TAX_RATE))
    for code in sorted({k for k, v in TAX_RATE_BY_TYPE.items() if v != DEFAULT_TAX_RATE}):
        out = F.when(c == code, F.lit(Decimal(TAX_RATE_BY_TYPE[code]))).otherwise(out)
    return out.cast(RATE)


def _hundredths_to_money(c: Column) -> Column:
    """Round a scale-6 product of (money x rate-in-percent) to money.

    ``x / 100`` rounded to 4 decimals equals ``x`` rounded to 2 decimals,
    shifted, so one exact rounding replaces a lossy division.
    """
    return (F.round(c, 2) * _cent()).cast(MONEY)


def sub_total(price: str | Column = "unit_price", qty: str | Column = "quantity") -> Column:
    """unit price x quantity, exact, as money."""
    return (col(price) * col(qty).cast("decimal(10,0)")).cast(MONEY)


def tax_amount(price: str | Column = "unit_price", qty: str | Column = "quantity",
               rate: str | Column = "tax_rate") -> Column:
    """unit price x quantity x rate / 100, rounded half away from zero to 4 decimals."""
    return _hundredths_to_money(col(price) * col(qty).cast("decimal(10,0)") * col(rate))


def line_total(price: str | Column = "unit_price", qty: str | Column = "quantity",
               rate: str | Column = "tax_rate") -> Column:
    """unit price x quantity x (1 + rate / 100), rounded half away from zero."""
    return _hundredths_to_money(
        col(price) * col(qty).cast("decimal(10,0)") * (col(rate) + _hundred())
    )


def money_text(c: str | Column) -> Column:
    """Money as plain text with two decimals ('1250.50'), rounded half away from zero."""
    return F.round(col(c), 2).cast("decimal(38,2)").cast("string")


def signed_dioptre(c: str | Column) -> Column:
    """'+0.00' for zero and above, '-0.75' below; NULL stays NULL."""
    c = col(c)
    return F.concat(F.when(c >= 0, F.lit("+")).otherwise(F.lit("")),
                    c.cast("decimal(10,2)").cast("string"))


def like_escape_free(text: str) -> str:
    """A search text used as a LIKE fragment: '%' and '_' stay wildcards."""
    return f"%{text}%"


def contains_ci(c: str | Column, text: str) -> Column:
    """Case-insensitive containment where '%' and '_' in the text are wildcards."""
    return col(c).ilike(like_escape_free(text))


def blank(c: str | Column) -> Column:
    """NULL or only blanks."""
    c = col(c)
    return c.isNull() | (F.trim(c) == "")
