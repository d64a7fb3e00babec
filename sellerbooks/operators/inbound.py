"""Inbound load: landed shipment pulls to the shipment and shipment-item tables.

A shipment row is landed each time its status changes.  Rows apply in order
of ``pulled_at``, then ``pull_id``; the first applied row of a shipment sets
its account, name and destination, and later rows change only its status.
Items are keyed by (shipment, SKU): a stored item is overwritten only when its
received quantity changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Every shipment status; the frequent run applies the open ones, the nightly run the closed ones.
ALL_STATUSES = ("WORKING", "SHIPPED", "IN_TRANSIT", "DELIVERED", "CHECKED_IN", "RECEIVING",
                "CLOSED", "CANCELLED", "DELETED")
OPEN_STATUSES = ("WORKING", "SHIPPED", "IN_TRANSIT", "DELIVERED", "CHECKED_IN", "RECEIVING")
NIGHTLY_STATUSES = ("CLOSED", "DELETED")
DONE_STATUSES = ("CLOSED", "CANCELLED", "DELETED")


def applied_shipment_rows(feed: DataFrame, statuses=ALL_STATUSES) -> DataFrame:
    return feed.filter(F.col("shipment_status").isin(list(statuses)))


def inbound_shipments(feed: DataFrame, statuses=ALL_STATUSES) -> DataFrame:
    """One row per shipment: first applied row's account, name and destination, last row's status."""
    rows = applied_shipment_rows(feed, statuses)
    order = F.struct("pulled_at", "pull_id")
    first = F.min_by(F.struct("source_name", "shipment_name", "destination"), order)
    return (rows.groupBy("shipment_id")
            .agg(first.alias("f"), F.max_by("shipment_status", order).alias("condition_name"))
            .select(F.col("shipment_id").alias("ext_shipment_id"), "f.source_name", "condition_name",
                    F.col("f.shipment_name").alias("ext_shipment_name"), "f.destination"))


def item_observations(feed: DataFrame, statuses=ALL_STATUSES) -> DataFrame:
    """Every item of every applied row, in apply order ``(pulled_at, pull_id, item_pos)``."""
    rows = applied_shipment_rows(feed, statuses)
    return rows.select("shipment_id", "pulled_at", "pull_id",
                       F.posexplode("items").alias("item_pos", "item")).select(
        "shipment_id", "pulled_at", "pull_id", "item_pos",
        F.col("item.seller_sku").alias("sku"),
        F.col("item.quantity_shipped").alias("quantity_shipped"),
        F.col("item.quantity_in_case").alias("quantity_in_case"),
        F.col("item.quantity_received").alias("quantity_received"))


def inbound_items(feed: DataFrame, statuses=ALL_STATUSES) -> DataFrame:
    """Stored quantities per (shipment, SKU) after all applied rows.

    An observation overwrites the stored item iff its received quantity
    differs from the stored one, which always equals the previous
    observation's; so the final row is the last observation whose received
    quantity differs from the one before it.  The window per item holds one
    row per sighting of its shipment.
    """
    obs = item_observations(feed, statuses)
    w = Window.partitionBy("shipment_id", "sku").orderBy("pulled_at", "pull_id", "item_pos")
    prev = F.lag("quantity_received").over(w)
    first = F.row_number().over(w) == 1
    accepted = obs.withColumn("_take", first | ~F.col("quantity_received").eqNullSafe(prev)).filter("_take")
    last = F.max_by(F.struct("quantity_shipped", "quantity_in_case", "quantity_received"),
                    F.struct("pulled_at", "pull_id", "item_pos"))
    return (accepted.groupBy("shipment_id", "sku").agg(last.alias("v"))
            .select(F.col("shipment_id").alias("inbound_shipment_id"), "sku",
                    "v.quantity_shipped", "v.quantity_in_case", "v.quantity_received"))


def first_receipts(feed: DataFrame) -> DataFrame:
    """``received_at`` per shipment and SKU: the first pull that showed any of its units as received."""
    return (item_observations(feed).filter("quantity_received > 0")
            .groupBy("shipment_id", "sku").agg(F.min("pulled_at").alias("received_at")))


def inbound_units(shipments: DataFrame, items: DataFrame) -> DataFrame:
    """Total units shipped and received over all shipments (one row)."""
    joined = items.join(shipments.select(F.col("ext_shipment_id").alias("inbound_shipment_id")),
                        "inbound_shipment_id", "inner")
    return joined.agg(F.sum("quantity_shipped").cast("bigint").alias("shipped"),
                      F.sum("quantity_received").cast("bigint").alias("received"))


def inbound_receipt_gaps(shipments: DataFrame, items: DataFrame) -> DataFrame:
    """Units shipped but not received, per closed shipment and SKU (nulls count 0)."""
    closed = shipments.filter(F.col("condition_name") == "CLOSED").select(
        F.col("ext_shipment_id").alias("inbound_shipment_id"), "destination")
    shipped = F.coalesce("quantity_shipped", F.lit(0))
    received = F.coalesce("quantity_received", F.lit(0))
    return (items.join(closed, "inbound_shipment_id", "inner")
            .filter(received < shipped)
            .select("inbound_shipment_id", "sku", "destination",
                    shipped.cast("bigint").alias("quantity_shipped"),
                    received.cast("bigint").alias("quantity_received"),
                    (shipped - received).cast("bigint").alias("missing_units")))


def shipment_status_history(feed: DataFrame) -> DataFrame:
    """First and last sighting of each (shipment, status), and how many pulls saw it."""
    return (feed.groupBy("shipment_id", "shipment_status")
            .agg(F.min("pulled_at").alias("first_seen"), F.max("pulled_at").alias("last_seen"),
                 F.count_distinct("pull_id").alias("pulls")))


def shipment_lead_time(feed: DataFrame) -> DataFrame:
    """Days from a shipment's first sighting to its first CLOSED sighting, per destination and month."""
    order = F.struct("pulled_at", "pull_id")
    per = feed.groupBy("shipment_id").agg(
        F.min("pulled_at").alias("first_seen"),
        F.min(F.when(F.col("shipment_status") == "CLOSED", F.col("pulled_at"))).alias("closed_at"),
        F.min_by("destination", order).alias("destination"))
    per = per.filter(F.col("closed_at").isNotNull())
    lead = (F.unix_seconds("closed_at") - F.unix_seconds("first_seen")) / F.lit(86400.0)
    month = F.date_format(F.convert_timezone(None, F.lit("UTC"), F.col("closed_at")), "yyyy-MM")
    return (per.select("destination", month.alias("month"), lead.alias("lead_days"))
            .groupBy("destination", "month")
            .agg(F.count(F.lit(1)).alias("shipments"), F.avg("lead_days").alias("avg_lead_days"),
                 F.max("lead_days").alias("max_lead_days")))
