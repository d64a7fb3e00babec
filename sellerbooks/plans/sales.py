"""Sales, fee, tax and promotion reports over the ledger and the order and refund lines.

Daily sales of a ledger row are its product, shipping and gift-wrap charges
plus their three taxes, over all event types.

Scale notes: every report is a partial (map-side) aggregate followed by one
shuffle on its grouping keys.  Windows run only after aggregation to one row
per day, and the hot SKU meets no per-SKU sort: the usual commission rate of a
SKU is found from per-(SKU, rate) counts, not by sorting all of its lines.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.money import gross_sales, ratio
from sellerbooks.functions.timecols import local_time, wall_clock, year_month

D = T.DecimalType


def _order_units(col: str = "quantity"):
    return F.when(F.col("type") == "Refund", -F.col(col)).otherwise(F.col(col))


def rolling_sales(ledger: DataFrame, as_of: datetime, days: int = 30) -> DataFrame:
    """Daily sales since midnight ``days`` days before ``as_of``, with trailing 7- and 30-row sums and means.

    The frames count rows (days with sales), not calendar days.
    """
    since = datetime.combine((as_of - timedelta(days=days)).date(), datetime.min.time())
    rows = ledger.filter(F.col("posted_dt") >= wall_clock(since))
    daily = rows.groupBy(F.to_date("posted_dt").alias("posted")).agg(F.sum(gross_sales()).alias("sales"))
    w = Window.orderBy("posted")
    w7, w30 = w.rowsBetween(-6, 0), w.rowsBetween(-29, 0)
    return daily.select(
        "posted", F.col("sales").cast(D(38, 2)).alias("sales"),
        F.sum("sales").over(w7).cast(D(38, 2)).alias("sum_7d"),
        F.avg("sales").over(w7).cast(D(38, 6)).alias("avg_7d"),
        F.sum("sales").over(w30).cast(D(38, 2)).alias("sum_30d"),
        F.avg("sales").over(w30).cast(D(38, 6)).alias("avg_30d"),
    ).orderBy(F.desc("posted"))


def top_sales_days(ledger: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` best sales days of all time, numbered from 1 (ties: earlier day first, no date last)."""
    day = F.date_format("posted_dt", "yyyy-MM-dd")
    daily = ledger.groupBy(day.alias("posted_dt")).agg(F.sum(gross_sales()).cast(D(38, 2)).alias("sales"))
    order = [F.desc("sales"), F.asc_nulls_last("posted_dt")]
    best = daily.orderBy(*order).limit(n)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("id"),
                       "posted_dt", "sales").orderBy("id")


def daily_sales_by_marketplace(ledger: DataFrame) -> DataFrame:
    """Gross sales, sold units and orders per day and marketplace."""
    is_order = F.col("event_type") == "Order"
    return (ledger.filter(F.col("posted_dt").isNotNull())
            .groupBy(F.to_date("posted_dt").alias("day"), "marketplace")
            .agg(F.sum(gross_sales()).cast(D(38, 2)).alias("sales"),
                 F.coalesce(F.sum(F.when(is_order, F.col("quantity"))), F.lit(0)).cast("bigint").alias("units"),
                 F.count_distinct(F.when(is_order, F.col("source_order_id"))).alias("orders")))


def facilitator_tax_summary(ledger: DataFrame) -> DataFrame:
    """Sales tax collected and tax withheld by the marketplace, per month and marketplace."""
    collected = F.col("product_charges_tax") + F.col("shipping_charges_tax") + F.col("giftwrap_charges_tax")
    out = (ledger.filter(F.col("posted_dt").isNotNull())
           .groupBy(year_month("posted_dt").alias("month"), "marketplace")
           .agg(F.sum(collected).cast(D(38, 2)).alias("tax_collected"),
                F.sum("marketplace_facilitator_tax").cast(D(33, 2)).alias("tax_withheld")))
    return out.withColumn("net_tax", (F.col("tax_collected") + F.col("tax_withheld")).cast(D(38, 2)))


def approx_distinct_orders_by_month(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct orders per month and marketplace, with exact line counts.

    Uses mergeable HyperLogLog sketches (``hll_sketch_agg``): each task keeps
    a fixed-size sketch per group, so memory does not grow with the number of
    orders.  Small groups stay in the sketch's exact list mode.
    """
    rows = ledger.filter((F.col("event_type") == "Order") & F.col("posted_dt").isNotNull())
    out = (rows.groupBy(year_month("posted_dt").alias("month"), "marketplace")
           .agg(F.hll_sketch_agg("source_order_id", lg_config_k).alias("sketch"),
                F.count(F.lit(1)).alias("line_count")))
    return out.select("month", "marketplace",
                      F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("approx_orders"),
                      "line_count")


def approx_top_skus(ledger: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` heaviest-selling SKUs by ordered units.

    Units per SKU are summed with a partial aggregate (each task holds one
    counter per SKU it sees, bounded by the catalog), and the top ``k`` are
    taken with a bounded top-k; the estimates are therefore exact.
    """
    units = (ledger.filter(F.col("event_type") == "Order")
             .groupBy("sku").agg(F.sum("quantity").alias("est_units")))
    order = [F.desc("est_units"), F.asc("sku")]
    top = units.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "sku",
                      F.col("est_units").cast("bigint").alias("est_units")).orderBy("rank")


def weekly_units_by_sku(sku_orders: DataFrame) -> DataFrame:
    """Net units and orders per SKU and week (weeks start on Monday)."""
    week = F.to_date(F.date_trunc("week", F.col("order_datetime")))
    return (sku_orders.filter(F.col("order_datetime").isNotNull())
            .groupBy("sku", week.alias("week_start"))
            .agg(F.sum(_order_units()).cast("bigint").alias("units"),
                 F.count_distinct(F.when(F.col("type") == "Order", F.col("source_order_id"))).alias("orders")))


def fee_rate_by_sku_month(sku_orders: DataFrame) -> DataFrame:
    """Selling-fee rate of sales and fulfilment fee per unit, per SKU and month."""
    rows = sku_orders.filter((F.col("type") == "Order") & F.col("order_datetime").isNotNull())
    out = (rows.groupBy("sku", year_month("order_datetime").alias("month"))
           .agg(F.sum("quantity").cast("bigint").alias("units"),
                F.sum("product_sales").cast(D(33, 2)).alias("product_sales"),
                F.sum("selling_fees").cast(D(33, 2)).alias("selling_fees"),
                F.sum("fba_fees").cast(D(33, 2)).alias("fba_fees")))
    return out.select("*",
                      ratio(-F.col("selling_fees"), F.col("product_sales")).alias("selling_fee_rate"),
                      ratio(-F.col("fba_fees"), F.col("units")).alias("fba_fee_per_unit"))


def refund_rate_by_sku(sku_orders: DataFrame) -> DataFrame:
    """Refunded units as a share of sold units, refund orders and refunded sales per SKU."""
    is_refund = F.col("type") == "Refund"
    out = sku_orders.groupBy("sku").agg(
        F.coalesce(F.sum(F.when(F.col("type") == "Order", F.col("quantity"))), F.lit(0)).cast("bigint")
        .alias("sold_units"),
        F.coalesce(F.sum(F.when(is_refund, F.col("quantity"))), F.lit(0)).cast("bigint").alias("refunded_units"),
        F.count_distinct(F.when(is_refund, F.col("source_order_id"))).alias("refund_orders"),
        F.coalesce(F.sum(F.when(is_refund, F.col("product_sales"))), F.lit(0)).cast(D(33, 2))
        .alias("refund_amount"))
    return out.select("sku", "sold_units", "refunded_units", "refund_orders",
                      ratio(F.col("refunded_units"), F.col("sold_units")).alias("refund_rate"),
                      "refund_amount")


def lower_median_by_key(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Exact lower median (value at position ceil(n/2)) of ``value`` per ``key``.

    Values are first counted per (key, value), so a key with many rows but
    few distinct values is reduced map-side; the running count then runs over
    distinct values only.
    """
    counts = df.groupBy(key, value).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(key).orderBy(value)
    running = counts.select(
        key, value,
        F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_n").over(Window.partitionBy(key)).alias("_total"))
    at_median = running.filter(F.col("_cum") >= F.ceil(F.col("_total") / 2))
    return at_median.groupBy(key).agg(F.min(value).alias(out))


def fee_anomalies(sku_orders: DataFrame, tolerance: float = 0.03) -> DataFrame:
    """Order lines whose commission rate departs from the SKU's usual (lower median) rate."""
    rows = sku_orders.filter((F.col("type") == "Order") & (F.col("product_sales") > 0))
    rate = (-F.col("selling_fees")).cast("double") / F.col("product_sales").cast("double")
    rows = rows.select("source_order_id", "sku", "order_datetime", rate.alias("rate"))
    usual = lower_median_by_key(rows, "sku", "rate", "usual_rate")
    return (rows.join(usual, "sku", "inner")
            .filter(F.abs(F.col("rate") - F.col("usual_rate")) > F.lit(tolerance))
            .select("source_order_id", "sku", "order_datetime", "rate", "usual_rate"))


def promotion_summary(events_current: DataFrame, zone: str = "UTC") -> DataFrame:
    """Promotion count, distinct promotion ids and amount per month and promotion type.

    ``events_current`` holds the settlement event rows of current pulls,
    each landed row once.
    """
    rows = events_current.filter(F.col("posted_date").isNotNull())
    items = rows.select(year_month(local_time("posted_date", zone)).alias("month"),
                        F.explode("items").alias("item"))
    promos = items.select("month", F.explode("item.promotions").alias("p"))
    return (promos.groupBy("month", F.col("p.promotion_type").alias("promotion_type"))
            .agg(F.count(F.lit(1)).alias("promotions"),
                 F.count_distinct("p.promotion_id").alias("distinct_promotion_ids"),
                 F.coalesce(F.sum("p.amount"), F.lit(0).cast(D(13, 2))).cast(D(23, 2)).alias("amount")))


def advertising_cost_ratio(expense_events: DataFrame, sku_orders: DataFrame) -> DataFrame:
    """Advertising spend against product sales per month (total cost of advertising)."""
    ads = (expense_events.filter(F.col("type") == "Advertising")
           .groupBy(year_month("expense_dt").alias("month"))
           .agg((-F.sum("total")).alias("ad_spend")))
    sales = (sku_orders.filter(F.col("order_datetime").isNotNull())
             .groupBy(year_month("order_datetime").alias("month"))
             .agg(F.sum("product_sales").alias("product_sales")))
    zero = F.lit(0).cast(D(33, 2))
    joined = ads.join(sales, "month", "full_outer").select(
        "month", F.coalesce(F.col("ad_spend").cast(D(33, 2)), zero).alias("ad_spend"),
        F.coalesce(F.col("product_sales").cast(D(33, 2)), zero).alias("product_sales"))
    return joined.withColumn("ad_ratio", ratio(F.col("ad_spend"), F.col("product_sales")))


def storage_fee_by_month(expense_events: DataFrame) -> DataFrame:
    """Storage and inbound-transport fees per month and fee type."""
    t = F.lower(F.col("type"))
    rows = expense_events.filter(t.contains("storage") | t.contains("inbound"))
    return (rows.groupBy(year_month("expense_dt").alias("month"), "type")
            .agg(F.sum("total").cast(D(33, 2)).alias("total"), F.count(F.lit(1)).alias("events")))


def inbound_fees(expense_events: DataFrame) -> DataFrame:
    """Total inbound-related marketplace fees per fee type."""
    rows = expense_events.filter(F.lower(F.col("type")).contains("inbound"))
    return rows.groupBy("type").agg(F.sum("total").cast(D(33, 2)).alias("total"))


def bought_together(lines: DataFrame) -> DataFrame:
    """Pairs of SKUs that orders hold together, with ``lift``, how far above chance that is.

    ``lines`` are ledger lines; an order holds the distinct SKUs of its ``Order`` lines.  Each order is
    paired within itself, so the work grows with the square of one order's SKUs, not of the catalog.
    """
    baskets = (lines.filter((F.col("event_type") == "Order") & F.col("sku").isNotNull() & F.col("source_order_id").isNotNull())
               .groupBy("source_order_id").agg(F.sort_array(F.collect_set("sku")).alias("skus")))
    after = lambda sku, at: F.transform(F.slice("skus", at + 2, F.size("skus")), lambda other: F.struct(sku.alias("a"), other.alias("b")))
    # One pass counts pairs, single SKUs (without b) and all orders (without either).
    held = F.concat(F.flatten(F.transform("skus", after)),
                    F.transform("skus", lambda sku: F.struct(sku.alias("a"), F.lit(None).cast("string").alias("b"))),
                    F.array(F.struct(F.lit(None).cast("string").alias("a"), F.lit(None).cast("string").alias("b"))))
    counts = baskets.select(F.inline(held)).groupBy("a", "b").agg(F.count("*").alias("n"))
    orders = F.sum(F.when(F.col("a").isNull(), F.col("n")))
    single = lambda name: counts.filter("a is not null and b is null").select(F.col("a").alias(f"sku_{name}"), F.col("n").alias(f"orders_{name}"))
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (counts.filter("b is not null").select(F.col("a").alias("sku_a"), F.col("b").alias("sku_b"), F.col("n").alias("orders_both"))
            .join(single("a"), "sku_a").join(single("b"), "sku_b").crossJoin(F.broadcast(counts.agg(orders.alias("all_orders"))))
            .select("sku_a", "sku_b", "orders_both", "orders_a", "orders_b",
                    (F.col("orders_both").cast("double") * F.col("all_orders") / chance).alias("lift")))
