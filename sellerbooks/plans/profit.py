"""Profit reports over order and refund lines joined to the cost in force.

All reports here start from :func:`sku_orders_view` (report-form order and
refund lines of the ledger) and :func:`costed_lines` (those lines with the
unit cost in force at their time).  Measures are shared:

* gross units add refunds, net units subtract them;
* ``cogs`` is ``-cost x quantity`` for an order and ``+cost x quantity`` for
  a refund;
* "selling fees" are the eight fee-like columns, plus ``fba_fees`` in the
  monthly, account and vendor reports.

Scale notes: the cost table comes from one bounded catalog and is broadcast
after its row count is checked, so the hot SKU never meets a shuffle join.
Distinct order counts use Spark's two-level distinct aggregation (first on
``(keys, order)``, then on the keys), so a hot month or SKU is reduced
map-side before its final shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.money import FEE_COLUMNS, add
from sellerbooks.functions.timecols import month_str, year_str
from sellerbooks.operators.catalog import UNKNOWN
from sellerbooks.operators.costs import join_effective_cost
from sellerbooks.operators.expenses import SGA_TYPES, type_is

D = T.DecimalType

SKU_ORDER_COLUMNS = [
    "order_datetime", "sku", "source_order_id", "type", "quantity", "product_sales",
    "shipping_credits", "gift_wrap_credits", "promotional_rebates", "sales_tax_collected",
    "marketplace_facilitator_tax", "transaction_fees", "other", "selling_fees", "fba_fees", "total",
]


def sku_orders_view(ledger: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Order and refund lines of the ledger in report form (one row per ledger row).

    ``keep`` names extra ledger columns to carry along (for example the seller
    account joined from the group table).
    """
    lines = ledger.filter(F.col("event_type").isin("Order", "Refund"))
    return lines.select(
        *keep,
        F.col("posted_dt").alias("order_datetime"), "sku", "source_order_id",
        F.col("event_type").alias("type"), "quantity",
        F.col("product_charges").alias("product_sales"),
        F.col("shipping_charges").alias("shipping_credits"),
        F.col("giftwrap_charges").alias("gift_wrap_credits"),
        "promotional_rebates",
        add("product_charges_tax", "shipping_charges_tax", "giftwrap_charges_tax").alias("sales_tax_collected"),
        "marketplace_facilitator_tax",
        F.lit(0).cast(D(23, 2)).alias("transaction_fees"),
        F.col("other_fees").alias("other"),
        "selling_fees", "fba_fees", "total",
    )


def costed_lines(sku_orders: DataFrame, costs: DataFrame, boundary: str = "strict") -> DataFrame:
    """Lines with a non-null time that match a cost version, with that version's ``cost``."""
    facts = sku_orders.filter(F.col("order_datetime").isNotNull())
    return join_effective_cost(facts, costs, "order_datetime", "inner", boundary)


def effective_cost_join(sku_orders: DataFrame, costs: DataFrame, boundary: str = "strict") -> DataFrame:
    out = costed_lines(sku_orders, costs, boundary)
    return out.select("order_datetime", "sku", "source_order_id", "type", "quantity",
                      "product_sales", "total", "cost")


# ---------------------------------------------------------------- measures

def _signed(col: str) -> Column:
    return F.when(F.col("type") == "Refund", -F.col(col)).otherwise(F.col(col))


def cogs_expr() -> Column:
    line = F.col("cost") * F.col("quantity")
    return F.when(F.col("type") == "Refund", line).otherwise(-line)


def fees_expr(with_fba: bool) -> Column:
    cols = FEE_COLUMNS + (["fba_fees"] if with_fba else [])
    return add(*cols)


def _margin_aggs(net_units: bool, with_fba: bool) -> list[Column]:
    units = _signed("quantity") if net_units else F.col("quantity")
    return [
        F.count_distinct("source_order_id").alias("order_count"),
        F.sum(units).alias("unit_count"),
        F.sum("product_sales").alias("product_sales"),
        F.sum(fees_expr(with_fba)).alias("selling_fees"),
        F.sum("fba_fees").alias("fba_fees"),
        F.sum(cogs_expr()).alias("cogs"),
    ]


def _with_month(lines: DataFrame) -> DataFrame:
    return lines.withColumn("year", year_str("order_datetime")).withColumn("month", month_str("order_datetime"))


# ---------------------------------------------------------------- monthly P&L

def monthly_expense_totals(expenses: DataFrame) -> DataFrame:
    """Per month of the entered expenses: overhead (salary and rent) and other typed expenses."""
    sga = type_is("type", *SGA_TYPES)
    return (expenses.filter(F.col("expense_datetime").isNotNull())
            .groupBy(year_str("expense_datetime").alias("year"), month_str("expense_datetime").alias("month"))
            .agg(F.sum(F.when(F.col("type").isNotNull() & ~sga, F.col("total"))).alias("expenses"),
                 F.sum(F.when(sga, F.col("total"))).alias("sga")))


def monthly_pl(sku_orders: DataFrame, costs: DataFrame, expenses: DataFrame,
               boundary: str = "strict") -> DataFrame:
    """Monthly profit and loss: one row per month with costed lines, ordered by month.

    ``selling_fees`` here includes fulfilment fees.  Expense-only months have
    no row; a month without expenses shows 0.00.
    """
    lines = _with_month(costed_lines(sku_orders, costs, boundary))
    sales = lines.groupBy("year", "month").agg(*_margin_aggs(net_units=False, with_fba=True))
    exp = monthly_expense_totals(expenses)
    zero = F.lit(0).cast(D(23, 2))
    out = sales.join(exp, ["year", "month"], "left").select(
        "year", "month", "order_count",
        F.col("unit_count").cast("bigint").alias("unit_count"),
        F.col("product_sales").cast(D(33, 2)).alias("product_sales"),
        F.col("selling_fees").cast(D(38, 2)).alias("selling_fees"),
        F.col("cogs").cast(D(38, 2)).alias("cogs"),
        F.coalesce(F.col("expenses"), zero).cast(D(23, 2)).alias("expenses"),
        F.coalesce(F.col("sga"), zero).cast(D(23, 2)).alias("sga"),
    )
    net = add("product_sales", "selling_fees", "cogs", "expenses", "sga").cast(D(38, 2))
    return out.withColumn("net_income", net).orderBy("year", "month")


def sku_monthly_pl(sku_orders: DataFrame, costs: DataFrame, sku: str | None = None) -> DataFrame:
    """Margin per SKU and month (gross units; fees without fulfilment fees, shown apart)."""
    lines = costed_lines(sku_orders, costs)
    if sku is not None:
        lines = lines.filter(F.col("sku") == F.lit(sku))
    lines = _with_month(lines)
    out = lines.groupBy("year", "month", "sku").agg(*_margin_aggs(net_units=False, with_fba=False))
    out = out.select(
        "year", "month", "sku", "order_count",
        F.col("unit_count").cast("bigint").alias("unit_count"),
        F.col("product_sales").cast(D(33, 2)).alias("product_sales"),
        F.col("selling_fees").cast(D(38, 2)).alias("selling_fees"),
        F.col("fba_fees").cast(D(33, 2)).alias("fba_fees"),
        F.col("cogs").cast(D(38, 2)).alias("cogs"),
    )
    net = add("product_sales", "selling_fees", "fba_fees", "cogs").cast(D(38, 2))
    return out.withColumn("net_income", net).orderBy("year", "month", "net_income", "sku")


def sku_margin_trend(sku_monthly: DataFrame) -> DataFrame:
    """Each SKU-month's net income next to the same SKU's net income in the previous calendar month.

    The previous month is found with an equi-join on (sku, month - 1) rather
    than a window, so a SKU with a long history is not sorted in one task.
    """
    cur = sku_monthly.select(
        "sku", "year", "month", "net_income",
        F.make_date(F.col("year").cast("int"), F.col("month").cast("int"), F.lit(1)).alias("_m"))
    prev = cur.select(F.col("sku").alias("_p_sku"), F.add_months("_m", 1).alias("_pm"),
                      F.col("net_income").alias("previous_net_income"))
    joined = cur.join(prev, (F.col("sku") == F.col("_p_sku")) & (F.col("_m") == F.col("_pm")), "left")
    return joined.select(
        "sku", "year", "month", "net_income", "previous_net_income",
        (F.col("net_income") - F.col("previous_net_income")).cast(D(38, 2)).alias("change"))


def account_monthly_pl(sku_orders_with_account: DataFrame, costs: DataFrame) -> DataFrame:
    """Monthly margin per seller account (lines carry ``source_name`` of their group)."""
    lines = _with_month(costed_lines(sku_orders_with_account, costs))
    out = lines.groupBy("source_name", "year", "month").agg(*_margin_aggs(net_units=False, with_fba=True))
    out = out.select(
        "source_name", "year", "month", "order_count",
        F.col("unit_count").cast("bigint").alias("unit_count"),
        F.col("product_sales").cast(D(33, 2)).alias("product_sales"),
        F.col("selling_fees").cast(D(38, 2)).alias("selling_fees"),
        F.col("cogs").cast(D(38, 2)).alias("cogs"))
    return out.withColumn("margin", add("product_sales", "selling_fees", "cogs").cast(D(38, 2)))


def vendor_monthly_pl(sku_orders: DataFrame, costs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Monthly sales, net units, fees, cost of goods and margin per vendor.

    The vendor of a SKU comes from the SKU table, which is the catalog plus a
    placeholder with vendor ``Unknown`` for every other SKU a line names; so a
    left join to the catalog with ``Unknown`` for the rest gives the same
    vendor without deriving the placeholders from the ledger first.
    """
    lines = _with_month(costed_lines(sku_orders, costs))
    lines = lines.join(catalog.select("sku", "vendor_name"), "sku", "left").withColumn(
        "vendor_name", F.coalesce(F.col("vendor_name"), F.lit(UNKNOWN)))
    out = lines.groupBy("vendor_name", "year", "month").agg(
        F.count_distinct("sku").alias("sku_count"), *_margin_aggs(net_units=True, with_fba=True))
    out = out.select(
        "vendor_name", "year", "month", "sku_count", "order_count",
        F.col("unit_count").cast("bigint").alias("unit_count"),
        F.col("product_sales").cast(D(33, 2)).alias("product_sales"),
        F.col("selling_fees").cast(D(38, 2)).alias("selling_fees"),
        F.col("cogs").cast(D(38, 2)).alias("cogs"))
    return out.withColumn("margin", add("product_sales", "selling_fees", "cogs").cast(D(38, 2)))


def cost_gap_lines(sku_orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Lines that only the inclusive boundary costs: sales on a cost version's last day."""
    inclusive = costed_lines(sku_orders, costs, "inclusive")
    facts_cols = ["order_datetime", "sku", "source_order_id", "type", "quantity", "product_sales"]
    missing_strict = join_effective_cost(inclusive, costs, "order_datetime", "left_anti", "strict")
    return missing_strict.select(*facts_cols, "cost")


def orders_missing_cost(ledger: DataFrame, costs: DataFrame) -> DataFrame:
    """Ledger lines of any type that no cost version covers under the strict rule."""
    missing = join_effective_cost(ledger, costs, "posted_dt", "left_anti", "strict")
    return missing.select("source_order_id", "sku", "posted_dt", F.lit(None).cast(D(13, 2)).alias("cost"))


def skus_missing_cost(ledger: DataFrame, costs: DataFrame) -> DataFrame:
    return orders_missing_cost(ledger, costs).select("sku").distinct().orderBy("sku")


def inventory_missing_cost(inventory: DataFrame, costs: DataFrame) -> DataFrame:
    """Stocked SKUs with no cost version at all, whatever the dates."""
    stocked = inventory.filter(F.col("quantity_total") > 0)
    return (stocked.join(costs.select("sku"), "sku", "left_anti")
            .select("sku", "quantity_total").distinct())


def sku_cost_history(costs: DataFrame, sku: str) -> DataFrame:
    return (costs.filter(F.col("sku") == F.lit(sku))
            .select("sku", "cost", "start_date", "end_date").orderBy("start_date"))


def sku_order_lines(sku_orders: DataFrame, sku: str) -> DataFrame:
    return sku_orders.filter(F.col("sku") == F.lit(sku)).orderBy("order_datetime")

