"""Reports that start from stock counts: where units went between two counts, and what the sold ones cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.timecols import local_date
from sellerbooks.operators import settlement as stl
from sellerbooks.operators.costs import join_effective_cost
from sellerbooks.operators.inbound import first_receipts, item_observations

ACCOUNT_SKU = ["source_name", "sku"]
MOVEMENTS = ["received_units", "sold_units", "returned_units", "adjusted_units"]
VALUE = T.DecimalType(38, 2)
#: Landed shipment rows whose items one task sorts; a shipment lists some tens of items.
SHIPMENTS_PER_TASK = 10_000


def or_zero(units: str | Column) -> Column:
    return F.coalesce(units, F.lit(0)).cast("bigint")


def counted_stock(stock_reports: DataFrame) -> DataFrame:
    """Units per account, SKU and report date over all conditions; rows that landed twice count once."""
    return (stock_reports.select("report_date", *ACCOUNT_SKU, "condition_name", "quantity").distinct()
            .groupBy(*ACCOUNT_SKU, "report_date").agg(or_zero(F.sum("quantity")).alias("units")))


def received_by_day(feed: DataFrame, shipments: DataFrame) -> DataFrame:
    """Units received per account, SKU and day: by how much each pull changed what the one before it showed."""
    in_order = Window.partitionBy("shipment_id", "sku").orderBy("pulled_at", "pull_id", "item_pos")
    change = or_zero("quantity_received") - F.lag(or_zero("quantity_received"), 1, 0).over(in_order)
    accounts = shipments.select(F.col("ext_shipment_id").alias("shipment_id"), "source_name")
    items = stl.spread_lines(item_observations(feed), feed, "shipment_id", per_task=SHIPMENTS_PER_TASK)
    return (items.withColumn("received_units", change).filter("received_units <> 0")
            .join(accounts, "shipment_id")
            .select(*ACCOUNT_SKU, local_date("pulled_at").alias("day"), "received_units"))


def shipped_by_day(lines: DataFrame, groups: DataFrame, events: DataFrame) -> DataFrame:
    """Units that fulfilment centres sent out and took back, per account, SKU and day.

    An order line with fulfilment fees left a fulfilment centre.  Refunded units return there if their
    order and SKU have such a line, whenever it was posted.  ``events`` are the landed events of the lines.
    """
    accounts = stl.current_pulls(groups).select("group_id", "source_name")
    fulfilled = (F.col("event_type") == "Order") & (F.col("fba_fees") != 0)
    refunded = F.col("list_kind") == stl.REFUND_LIST
    # Grouping and window both fit this partitioning, so a task holds a bounded number of orders.
    shipped = stl.spread_lines(lines.filter(fulfilled | refunded).join(accounts, "group_id"), events, "source_order_id")
    per_order = (shipped
                 .groupBy("source_order_id", *ACCOUNT_SKU, local_date("posted_date").alias("day"))
                 .agg(F.sum(F.when(fulfilled, F.col("quantity"))).alias("sold_units"),
                      F.sum(F.when(refunded, F.col("quantity"))).alias("refunded_units"),
                      F.max(fulfilled).alias("fulfilled")))
    sent_out = F.max("fulfilled").over(Window.partitionBy("source_order_id", "sku"))
    return per_order.withColumn("sent_out", sent_out).filter("sent_out").select(
        *ACCOUNT_SKU, "day", "sold_units", F.col("refunded_units").alias("returned_units"))


def stock_reconciliation(stock_reports: DataFrame, feed: DataFrame, shipments: DataFrame, lines: DataFrame,
                         groups: DataFrame, stock_adjustments: DataFrame, events: DataFrame | None = None) -> DataFrame:
    """Each change between two stock counts of an account's SKU, with the movements that explain it.

    ``unexplained_units`` is what remains: below 0, units have vanished.  Movements are summed per day
    before they meet the counts, so that the best-selling SKU has one row a day, however much it sells.
    ``events`` are the landed events of ``lines``, which are counted themselves without them.
    """
    adjusted = (stock_adjustments.dropDuplicates(["adjustment_id"])
                .select("source_name", F.col("seller_sku").alias("sku"), local_date("adjusted_at").alias("day"),
                        F.col("quantity").alias("adjusted_units")))
    counts = counted_stock(stock_reports).withColumnRenamed("report_date", "day")
    rows = counts
    for moved in (received_by_day(feed, shipments), shipped_by_day(lines, groups, lines if events is None else events), adjusted):
        rows = rows.unionByName(moved.filter("day IS NOT NULL"), allowMissingColumns=True)
    days = rows.groupBy(*ACCOUNT_SKU, "day").agg(
        F.sum("units").alias("units"), *[or_zero(F.sum(m)).alias(m) for m in MOVEMENTS])

    in_time = Window.partitionBy(*ACCOUNT_SKU).orderBy("day")
    earlier = in_time.rowsBetween(Window.unboundedPreceding, -1)
    at_counts = days.select(*ACCOUNT_SKU, "day", "units", *[or_zero(F.sum(m).over(earlier)).alias(m) for m in MOVEMENTS]
                            ).filter("units IS NOT NULL")
    between = at_counts.select(
        *ACCOUNT_SKU, F.col("day").alias("from_date"), F.lead("day").over(in_time).alias("to_date"),
        F.col("units").alias("opening_units"),
        *[(F.lead(m).over(in_time) - F.col(m)).alias(m) for m in MOVEMENTS],
        F.lead("units").over(in_time).alias("closing_units"))
    return between.filter("to_date IS NOT NULL").withColumn("unexplained_units", F.expr(
        "closing_units - opening_units - received_units + sold_units - returned_units - adjusted_units"))


def stock_at_new_year(stock_reports: DataFrame) -> DataFrame:
    """``year``, ``sku`` and ``units`` on hand on each 1 January, over all accounts.

    Each account's latest report up to that day counts, up to the January after the last report of all.
    A SKU missing from that report has no stock.
    """
    last = stock_reports.agg((F.year(F.max("report_date")) + 1).alias("last_year"))
    following = F.lead("report_date").over(Window.partitionBy("source_name").orderBy("report_date"))
    first_year = F.year(F.date_sub("report_date", 1)) + 1
    reports = (stock_reports.select("source_name", "report_date").distinct().withColumn("following", following)
               .crossJoin(F.broadcast(last))
               .withColumn("until", F.coalesce(F.year(F.date_sub("following", 1)), "last_year"))
               .filter(first_year <= F.col("until"))
               .select("source_name", "report_date", F.explode(F.sequence(first_year, "until")).alias("year")))
    return (counted_stock(stock_reports).join(reports, ["source_name", "report_date"])
            .groupBy("year", "sku").agg(F.sum("units").alias("units")))


def tax_cost_of_goods(stock_reports: DataFrame, feed: DataFrame, items: DataFrame, costs: DataFrame) -> DataFrame:
    """Cost of goods sold per tax year and SKU: opening stock plus purchases less closing stock.

    Stock is valued at the cost in force on 1 January, purchases at that of the day they were received.
    A year's closing stock is the next year's opening stock.  SKUs without any cost have no values.
    """
    def part(name: str, year: Column, day: Column, units: str) -> list[Column]:
        return [year.alias("tax_year"), "sku", F.lit(name).alias("part"), day.alias("day"), F.col(units).alias("units")]

    stock = stock_at_new_year(stock_reports)
    new_year = F.make_date("year", F.lit(1), F.lit(1))
    received = local_date("received_at")
    purchases = (items.filter("quantity_received > 0").withColumnRenamed("inbound_shipment_id", "shipment_id")
                 .join(first_receipts(feed), ["shipment_id", "sku"]))
    parts = (stock.select(*part("opening", F.col("year"), new_year, "units"))
             .unionByName(stock.select(*part("closing", F.col("year") - 1, new_year, "units")))
             .unionByName(purchases.select(*part("purchased", F.year(received), received, "quantity_received")))
             .groupBy("tax_year", "sku", "part", "day").agg(F.sum("units").alias("units")))
    reported = stock_reports.select(F.year("report_date").alias("tax_year")).distinct()
    valued = join_effective_cost(parts.join(F.broadcast(reported), "tax_year", "left_semi"), costs, ts="day",
                                 how="left", boundary="inclusive")

    def total(name: str, amount: Column) -> Column:
        return F.coalesce(F.sum(F.when(F.col("part") == name, amount)), F.lit(0))

    names = ["opening", "purchased", "closing"]
    value = F.col("units") * F.col("cost")
    return (valued.groupBy("tax_year", "sku")
            .agg(*[total(n, F.col("units")).cast("bigint").alias(f"{n}_units") for n in names],
                 *[F.when(F.count("cost") > 0, total(n, value)).cast(VALUE).alias(f"{n}_value") for n in names])
            .filter("opening_units <> 0 OR purchased_units <> 0 OR closing_units <> 0")
            .withColumn("cost_of_goods", F.expr("opening_value + purchased_value - closing_value").cast(VALUE)))
