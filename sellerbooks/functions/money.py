"""Column expressions for money: exact decimals, never doubles.

Income is positive and every cost negative, so profit is a plain sum.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(13, 2)

# The eleven money buckets of a ledger line, in ledger column order.
BUCKETS = [
    "product_charges", "product_charges_tax", "shipping_charges", "shipping_charges_tax",
    "giftwrap_charges", "giftwrap_charges_tax", "marketplace_facilitator_tax",
    "promotional_rebates", "selling_fees", "fba_fees", "other_fees",
]

# Report-form money columns of an order or refund line, in column order.
ORDER_LINE_MONEY = [
    "product_sales", "shipping_credits", "gift_wrap_credits", "promotional_rebates",
    "sales_tax_collected", "marketplace_facilitator_tax", "transaction_fees", "other",
    "selling_fees", "fba_fees",
]

# The eight fee-like columns that, with fba_fees, make up "selling fees" in the P&L.
FEE_COLUMNS = [
    "shipping_credits", "gift_wrap_credits", "promotional_rebates", "sales_tax_collected",
    "marketplace_facilitator_tax", "transaction_fees", "other", "selling_fees",
]


def money(col: Column | str) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast(MONEY)


def add(*cols: Column | str) -> Column:
    """Exact sum of columns (decimal widening, no rounding)."""
    exprs = [F.col(c) if isinstance(c, str) else c for c in cols]
    out = exprs[0]
    for e in exprs[1:]:
        out = out + e
    return out


def gross_sales(prefix: str = "") -> Column:
    """Charges plus their taxes: product, shipping and gift wrap."""
    return add(*[F.col(prefix + c) for c in (
        "product_charges", "shipping_charges", "giftwrap_charges",
        "product_charges_tax", "shipping_charges_tax", "giftwrap_charges_tax")])


def sum_or_zero(col: Column | str) -> Column:
    """``sum`` that yields 0.00 instead of null over no rows."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.sum(c), F.lit(0).cast(MONEY))


def ratio(numerator: Column, denominator: Column) -> Column:
    """One double division of exact values; null when the divisor is 0 or null."""
    return F.try_divide(numerator.cast("double"), F.nullif(denominator, F.lit(0)).cast("double"))
