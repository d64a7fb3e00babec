"""Stock reports: SKU performance with weeks of cover, replenishment, valuation and reorder quantities.

Sales are aggregated to one row per SKU (or SKU and cost) before they meet the
stock rows, so a SKU listed under several stock rows repeats one summary row,
never its lines.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.money import add
from sellerbooks.functions.timecols import wall_clock
from sellerbooks.operators.inbound import DONE_STATUSES
from sellerbooks.plans.profit import cogs_expr, costed_lines, fees_expr

D = T.DecimalType
NO_STOCK = "N/A"


def _net_units() -> Column:
    return F.when(F.col("type") == "Refund", -F.col("quantity")).otherwise(F.col("quantity"))


def _recent_lines(sku_orders: DataFrame, costs: DataFrame, as_of: datetime, days: int) -> DataFrame:
    since = as_of - timedelta(days=days)
    lines = costed_lines(sku_orders, costs)
    return lines.filter(F.col("order_datetime") > wall_clock(since))


def _sales_summary(lines: DataFrame, keys: list[str]) -> DataFrame:
    return lines.groupBy(*keys).agg(
        F.min("order_datetime").alias("oldest_order"),
        F.count_distinct("source_order_id").alias("order_count"),
        F.sum(_net_units()).cast("bigint").alias("unit_count"),
        F.sum("product_sales").cast(D(33, 2)).alias("product_sales"),
        F.sum(fees_expr(with_fba=False)).cast(D(38, 2)).alias("selling_fees"),
        F.sum("fba_fees").cast(D(33, 2)).alias("fba_fees"),
        F.sum(cogs_expr()).cast(D(38, 2)).alias("cogs"))


def _with_stock(summary: DataFrame, stock_rows: DataFrame) -> DataFrame:
    stock = stock_rows.select("sku", "source_name", "condition_name", "quantity")
    joined = summary.join(stock, "sku", "left")
    has_row = F.col("source_name").isNotNull() | F.col("condition_name").isNotNull() | F.col("quantity").isNotNull()
    return joined.select(
        "*",
        F.when(has_row, F.col("source_name")).otherwise(F.lit(NO_STOCK)).alias("_src"),
        F.when(has_row, F.col("condition_name")).otherwise(F.lit(NO_STOCK)).alias("_cond"),
        F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint").alias("_qty"),
    ).drop("source_name", "condition_name", "quantity") \
        .withColumnRenamed("_src", "source_name").withColumnRenamed("_cond", "condition_name") \
        .withColumnRenamed("_qty", "quantity")


def _safe_div(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), F.nullif(den.cast("double"), F.lit(0.0)))


def sku_performance(sku_orders: DataFrame, costs: DataFrame, listings: DataFrame, stock_rows: DataFrame,
                    as_of: datetime, days: int = 180) -> DataFrame:
    """Six-month performance of active SKUs per stock row, worst contribution margin first."""
    active = listings.filter(F.col("active")).select("sku").distinct()
    lines = _recent_lines(sku_orders, costs, as_of, days).join(active, "sku", "left_semi")
    summary = _sales_summary(lines, ["sku"])
    rows = _with_stock(summary, stock_rows)
    age = F.least(F.datediff(F.lit(as_of.date()), F.to_date("oldest_order")), F.lit(days))
    velocity = _safe_div(F.col("unit_count"), age / F.lit(7.0))
    rows = rows.withColumn("weekly_velocity", velocity)
    margin = add("product_sales", "selling_fees", "fba_fees", "cogs").cast(D(38, 2))
    return rows.select(
        "oldest_order", "sku", F.lit(1).alias("is_active"), "source_name", "condition_name", "quantity",
        "order_count", "unit_count", "weekly_velocity",
        _safe_div(F.col("quantity"), F.col("weekly_velocity")).alias("woc"),
        "product_sales", "selling_fees", "fba_fees", "cogs", margin.alias("contrib_margin"),
    ).orderBy("contrib_margin", "sku", "source_name", "condition_name")


def replenishment(sku_orders: DataFrame, costs: DataFrame, stock_rows: DataFrame,
                  as_of: datetime, days: int = 180) -> DataFrame:
    """Reorder view for all SKUs: one row per (SKU, cost in force, stock row), fixed 180/7 divisor."""
    lines = _recent_lines(sku_orders, costs, as_of, days)
    summary = _sales_summary(lines, ["sku", "cost"])
    rows = _with_stock(summary, stock_rows)
    velocity = _safe_div(F.col("unit_count"), F.lit(days) / F.lit(7.0))
    rows = rows.withColumn("weekly_velocity", velocity)
    margin = add("product_sales", "selling_fees", "fba_fees", "cogs").cast(D(38, 2))
    return rows.select(
        "oldest_order", "sku", "cost", "source_name", "condition_name", "quantity",
        (F.col("quantity") * F.col("cost")).cast(D(34, 2)).alias("value"),
        "order_count", "unit_count", "weekly_velocity",
        _safe_div(F.col("quantity"), F.col("weekly_velocity")).alias("woc"),
        "product_sales", "selling_fees", "fba_fees", "cogs", margin.alias("contrib_margin"),
    ).orderBy("contrib_margin", "sku", "cost", "source_name", "condition_name")


def inventory_valuation(inventory: DataFrame, costs: DataFrame) -> DataFrame:
    """Current stock per account and SKU valued at the SKU's open cost version."""
    open_cost = costs.filter(F.col("end_date").isNull()).select("sku", "cost")
    return inventory.join(open_cost, "sku", "left").select(
        "source_name", "sku", "quantity_total", "cost",
        (F.col("quantity_total") * F.col("cost")).cast(D(34, 2)).alias("value"))


def reorder_quantities(sku_orders: DataFrame, inventory: DataFrame, shipments: DataFrame,
                       items: DataFrame, packs: DataFrame, as_of: datetime,
                       target_weeks: int = 12, days: int = 180) -> DataFrame:
    """Units to reorder per SKU to reach ``target_weeks`` of cover, in whole case packs.

    need = velocity x target_weeks - on hand - inbound, with velocity = net
    units of the last ``days`` days / (days / 7).  The rounding to packs is
    done in exact integers: need x days = units x 7 x target - days x (on
    hand + inbound).
    """
    since = as_of - timedelta(days=days)
    units = (sku_orders.filter(F.col("order_datetime") > wall_clock(since))
             .groupBy("sku").agg(F.sum(_net_units()).cast("bigint").alias("units")))
    on_hand = inventory.groupBy("sku").agg(F.sum("quantity_total").cast("bigint").alias("on_hand"))
    open_ships = shipments.filter(~F.col("condition_name").isin(list(DONE_STATUSES))).select(
        F.col("ext_shipment_id").alias("inbound_shipment_id"))
    gap = F.greatest(F.coalesce("quantity_shipped", F.lit(0)) - F.coalesce("quantity_received", F.lit(0)),
                     F.lit(0))
    inbound = (items.join(open_ships, "inbound_shipment_id", "left_semi")
               .groupBy("sku").agg(F.sum(gap).cast("bigint").alias("inbound")))
    pack = packs.select("sku", F.when(F.col("pack_size") >= 1, F.col("pack_size")).alias("pack"))
    # Stock below 0 is a need even without sales.
    rows = (units.join(on_hand, "sku", "full").join(inbound, "sku", "left").join(pack, "sku", "left")
            .select("sku", F.coalesce("units", F.lit(0)).alias("units"), F.coalesce("on_hand", F.lit(0)).cast("bigint").alias("on_hand"),
                    F.coalesce("inbound", F.lit(0)).cast("bigint").alias("inbound"),
                    F.coalesce("pack", F.lit(1)).cast("bigint").alias("pack")))
    need_scaled = (F.col("units") * F.lit(7 * target_weeks)
                   - F.lit(days) * (F.col("on_hand") + F.col("inbound"))).cast("decimal(38,0)")
    packs_needed = F.ceil(need_scaled / (F.lit(days) * F.col("pack")).cast("decimal(38,0)"))
    return (rows.filter(need_scaled > 0)
            .select("sku", (F.col("units") * F.lit(7.0) / F.lit(float(days))).alias("velocity"),
                    "on_hand", "inbound", "pack",
                    (packs_needed * F.col("pack")).cast("bigint").alias("reorder_units")))
