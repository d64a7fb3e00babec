"""Reports for planning cash and claims: expected transfers, unpaid reimbursements, and what storage costs per unit."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.timecols import local_date, local_time, year_month
from sellerbooks.operators import settlement as stl
from sellerbooks.operators.inbound import first_receipts

REIMBURSEMENTS = ["WAREHOUSE_LOST", "WAREHOUSE_DAMAGE"]
TAKEN_BACK = "COMPENSATED_CLAWBACK"
ACCOUNT_SKU = ["source_name", "sku"]


def payout_calendar(groups: DataFrame, period_days: int = 14, transfer_days: int = 2) -> DataFrame:
    """Each settlement group's transfer with its date, received or still expected.

    A group without a transfer date gets one ``transfer_days`` after its end;
    one that is still open is taken to last ``period_days``.
    """
    ends = F.coalesce(F.to_date("event_end_dt"), F.date_add(F.to_date("event_start_dt"), period_days - 1))
    received = F.coalesce(F.col("transfer_status") == "Succeeded", F.lit(False))
    return groups.select(
        F.col("ext_financial_event_group_id").alias("group_id"), "source_name",
        F.coalesce(F.to_date("fund_transfer_dt"), F.date_add(ends, transfer_days)).alias("transfer_date"),
        F.when(received, "received").otherwise("expected").alias("state"),
        F.col("total").alias("amount"), "currency_code")


def reimbursement_claims(stock_adjustments: DataFrame, groups: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Units lost or damaged in fulfilment centres against those reimbursed, per account and SKU.

    ``open_units`` is what can still be claimed; found units and reimbursements reduce it, and
    reimbursements taken back raise it again.
    """
    def units(reason: str):
        return F.coalesce(F.sum(F.when(F.col("reason") == reason, F.col("quantity"))), F.lit(0))

    taken = (stock_adjustments.dropDuplicates(["adjustment_id"])
             .groupBy("source_name", F.col("seller_sku").alias("sku"))
             .agg((-units("Lost")).alias("lost_units"), (-units("Damaged")).alias("damaged_units"),
                  units("Found").alias("found_units"),
                  F.max(F.col("reason").isin("Lost", "Damaged")).alias("_claimable"))
             .filter("_claimable").drop("_claimable"))

    pulls = stl.current_pulls(groups)
    lines = stl.adjustment_lines(stl.adjustments_of_current_pulls(adjustments, pulls))
    back = F.col("event_type") == TAKEN_BACK
    paid = (lines.filter(F.col("event_type").isin(*REIMBURSEMENTS, TAKEN_BACK))
            .join(pulls.select("group_id", "source_name"), "group_id")
            .groupBy(*ACCOUNT_SKU)
            .agg(F.sum(F.when(back, -F.col("quantity")).otherwise(F.col("quantity"))).alias("reimbursed_units"),
                 F.sum("total").alias("reimbursed_amount")))
    out = taken.join(paid, ACCOUNT_SKU, "left").select(
        *ACCOUNT_SKU, "lost_units", "damaged_units", "found_units",
        F.coalesce("reimbursed_units", F.lit(0)).cast("bigint").alias("reimbursed_units"),
        F.coalesce("reimbursed_amount", stl.line_zero()).cast(T.DecimalType(33, 2)).alias("reimbursed_amount"))
    return out.withColumn("open_units", F.expr("lost_units + damaged_units - found_units - reimbursed_units"))


def storage_fee_per_unit(groups: DataFrame, expense_events: DataFrame, history: DataFrame,
                         lines: DataFrame) -> DataFrame:
    """Each account's monthly storage fees, spread over its average units on hand per SKU.

    ``history`` has one row per stock version.  A version counts for the days
    at whose end it was in force, found by arithmetic per month, not a row per
    day.  An account's month holds one row per SKU of the catalog.
    """
    accounts = stl.current_pulls(groups).select("group_id", "source_name")
    fees = (expense_events.filter(F.lower("type").contains("storage"))
            .join(accounts, F.col("feg_id") == F.col("group_id"))
            .groupBy("source_name", F.trunc("expense_dt", "month").alias("first_day"))
            .agg((-F.sum("total")).cast("double").alias("fee")).filter("fee <> 0")
            .withColumn("last_day", F.last_day("first_day")))
    versions = history.filter("quantity_total > 0").select(
        *ACCOUNT_SKU, "quantity_total", local_date("valid_from").alias("since"),
        F.date_sub(local_date("valid_to"), 1).alias("until"))
    begins = F.greatest("since", "first_day")
    ends = F.least("until", "last_day")  # an open version has no "until", which least() passes over
    stock = (versions.join(fees, "source_name").filter(ends >= begins)
             .groupBy(*ACCOUNT_SKU, "first_day", "last_day", "fee")
             .agg(F.sum(F.col("quantity_total") * (F.datediff(ends, begins) + 1)).alias("unit_days")))
    sold = (lines.filter(F.col("event_type") == "Order").join(accounts, "group_id")
            .groupBy(*ACCOUNT_SKU, year_month(local_time("posted_date")).alias("month"))
            .agg(F.sum("quantity").alias("units_sold")))
    days = F.dayofmonth("last_day")
    month_total = F.sum("unit_days").over(Window.partitionBy("source_name", "first_day"))
    return (stock.select(year_month("first_day").alias("month"), *ACCOUNT_SKU, (F.col("unit_days") / days).alias("avg_units"),
                         (F.col("fee") / (month_total / days)).alias("fee_per_unit"))
            .withColumn("storage_fee", F.col("fee_per_unit") * F.col("avg_units"))
            .join(sold, ["month", *ACCOUNT_SKU], "left")
            .select("month", *ACCOUNT_SKU, "avg_units", "fee_per_unit", "storage_fee",
                    F.coalesce("units_sold", F.lit(0)).cast("bigint").alias("units_sold")))


#: Columns of :func:`inventory_age`, with the greatest age in days that each one holds.
AGES = {"units_0_90": 90, "units_91_180": 180, "units_181_365": 365, "units_over_365": None}


def inventory_age(inventory: DataFrame, feed: DataFrame, shipments: DataFrame, items: DataFrame,
                  supply: DataFrame) -> DataFrame:
    """Units on hand per account and SKU by the age of the receipts they came with.

    The oldest units leave first, so the stock consists of the units received last: each age takes as many
    units as it received, until the stock is used up.  A receipt dates from the first pull that showed any
    of its units; stock beyond all receipts is ``undated_units``.
    """
    today = supply.agg(F.max("pulled_at").alias("today"))
    days = F.floor((F.unix_micros("today") - F.unix_micros("received_at")) / F.lit(86_400_000_000))
    receipts = (items.filter("quantity_received > 0").withColumnRenamed("inbound_shipment_id", "shipment_id")
                .join(first_receipts(feed), ["shipment_id", "sku"])
                .join(shipments.select(F.col("ext_shipment_id").alias("shipment_id"), "source_name"), "shipment_id")
                .crossJoin(F.broadcast(today)).withColumn("days", days))
    age = F.lit(None)
    for name, limit in reversed(AGES.items()):
        age = F.lit(name) if limit is None else F.when(F.col("days") <= limit, name).otherwise(age)
    received = receipts.withColumn("age", age).groupBy(*ACCOUNT_SKU).agg(
        *[F.sum(F.when(F.col("age") == name, F.col("quantity_received"))).alias(f"{name}_received") for name in AGES])
    out = (inventory.filter("quantity_total > 0").select(*ACCOUNT_SKU, F.col("quantity_total").alias("on_hand"))
           .join(received, ACCOUNT_SKU, "left").withColumn("undated_units", F.col("on_hand")))
    for name in AGES:
        out = out.withColumn(name, F.least("undated_units", F.coalesce(f"{name}_received", F.lit(0)))).withColumn(
            "undated_units", F.col("undated_units") - F.col(name))
    return out.select(*ACCOUNT_SKU, "on_hand", *AGES, "undated_units")
