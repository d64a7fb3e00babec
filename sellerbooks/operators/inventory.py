"""Inventory load: landed supply pulls to current stock, listings and stock history.

Pulls apply in order of ``pulled_at``, then ``pull_id``.  Within a pull the
last row of a (seller account, SKU) by ``(page_no, pos)`` wins; a winner
with a null quantity is rejected.  A known key is overwritten even with zeros,
an unknown key is inserted only with stock, and keys absent from a pull keep
their values.

The final table therefore has a closed form: a key is stored iff one of its
applied rows has stock, and it then holds its last applied row.  That is two
aggregates (winner per pull, then last per key) instead of a replay, and both
combine map-side, so a key seen in many pulls is reduced before its shuffle.
Per-key windows are used only for the change history, whose rows per key are
bounded by the number of pulls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellerbooks.functions.timecols import local_date

KEY = ["source_name", "sku"]
PULL_ORDER = ["pulled_at", "pull_id"]


def pull_winners(supply: DataFrame, zone: str = "UTC") -> DataFrame:
    """The winning row of each (account, SKU) in each pull, with its ``instock_date``.

    Columns: ``source_name, sku, pull_id, pulled_at, page_no, pos, asin,
    quantity_instock, quantity_total, instock_date``.
    """
    avail = F.col("earliest_availability")
    instock_date = F.when(avail["timepoint_type"] == "DateTime", local_date(avail["date_time"], zone)) \
        .otherwise(local_date("pulled_at", zone))
    rows = supply.select(
        "source_name", F.col("seller_sku").alias("sku"), "pull_id", "pulled_at", "page_no", "pos", "asin",
        F.col("in_stock_qty").alias("quantity_instock"), F.col("total_qty").alias("quantity_total"),
        instock_date.alias("instock_date"))
    payload = [c for c in rows.columns if c not in ("source_name", "sku", "pull_id")]
    last = F.max_by(F.struct(*payload), F.struct("page_no", "pos")).alias("w")
    return rows.groupBy("source_name", "sku", "pull_id").agg(last).select("source_name", "sku", "pull_id", "w.*")


def applied_rows(supply: DataFrame, zone: str = "UTC") -> DataFrame:
    """Pull winners with both quantities present (rows the load applies or may insert)."""
    w = pull_winners(supply, zone)
    return w.filter(F.col("quantity_instock").isNotNull() & F.col("quantity_total").isNotNull())


def rejected_rows(supply: DataFrame, zone: str = "UTC") -> DataFrame:
    """Pull winners held back because a quantity is missing."""
    w = pull_winners(supply, zone)
    return w.filter(F.col("quantity_instock").isNull() | F.col("quantity_total").isNull())


def _has_stock():
    return (F.col("quantity_instock") != 0) | (F.col("quantity_total") != 0)


def inventory_load(supply: DataFrame, zone: str = "UTC") -> DataFrame:
    """Current stock per (account, SKU) after all pulls are applied to an empty table."""
    rows = applied_rows(supply, zone)
    last = F.max_by(F.struct("quantity_instock", "quantity_total", "instock_date"), F.struct(*PULL_ORDER))
    out = rows.groupBy(*KEY).agg(last.alias("v"), F.max(_has_stock()).alias("stored"))
    return out.filter("stored").select(
        "sku", "source_name", "v.quantity_instock", "v.quantity_total", "v.instock_date")


def active_listings(supply: DataFrame, zone: str = "UTC") -> DataFrame:
    """Listing of each SKU (listing id and channel) from its last processed supply row.

    A SKU is listed once any processed row has stock; listings are never
    deactivated.  The key is the SKU alone, across accounts.
    """
    rows = applied_rows(supply, zone)
    last = F.max_by(F.struct("asin", "source_name"), F.struct("pulled_at", "pull_id", "page_no", "pos"))
    in_stock = (F.col("quantity_instock") > 0) | (F.col("quantity_total") > 0)
    out = rows.groupBy("sku").agg(last.alias("v"), F.max(in_stock).alias("listed"))
    return out.filter("listed").select(
        "sku", F.col("v.asin").alias("sku_source_id"), F.col("v.source_name").alias("source_name"),
        F.lit(True).alias("active"))


def inventory_change_history(supply: DataFrame, zone: str = "UTC") -> DataFrame:
    """Effective-dated stock versions per (account, SKU): one version per applied change.

    ``valid_from`` is the pull time of the change and ``valid_to`` the next
    version's ``valid_from`` (null for the current one).
    """
    rows = applied_rows(supply, zone)
    w = Window.partitionBy(*KEY).orderBy(*PULL_ORDER)
    started = F.max(_has_stock().cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)) == 1
    applied = rows.withColumn("_started", started).filter("_started")
    prev_in = F.lag("quantity_instock").over(w)
    prev_tot = F.lag("quantity_total").over(w)
    first = F.row_number().over(w) == 1
    changed = first | (prev_in != F.col("quantity_instock")) | (prev_tot != F.col("quantity_total"))
    versions = applied.withColumn("_changed", changed).filter("_changed")
    nxt = F.lead("pulled_at").over(w)
    return versions.select(
        "source_name", "sku", F.col("pulled_at").alias("valid_from"), nxt.alias("valid_to"),
        "quantity_instock", "quantity_total")


def stock_out_days(history: DataFrame, start_date, end_date) -> DataFrame:
    """Days each (account, SKU) had no sellable stock at the end of the day (UTC).

    A day counts when the version in force at 23:59:59 UTC has zero in-stock
    units.  Each version covers the days from its start date to the day before
    its end date, so days are counted arithmetically per version, without
    generating a row per day.
    """
    zero = history.filter(F.col("quantity_instock") == 0)
    first_day = F.greatest(local_date("valid_from", "UTC"), F.lit(start_date).cast("date"))
    last_day = F.least(
        F.coalesce(F.date_sub(local_date("valid_to", "UTC"), 1), F.lit(end_date).cast("date")),
        F.lit(end_date).cast("date"))
    spans = zero.select(*KEY, first_day.alias("d0"), last_day.alias("d1")).filter(F.col("d1") >= F.col("d0"))
    return (spans.groupBy(*KEY)
            .agg(F.sum(F.datediff("d1", "d0") + 1).cast("bigint").alias("out_days"),
                 F.min("d0").alias("first_out_day")))


def low_stock_alerts(supply: DataFrame, threshold: int = 5, zone: str = "UTC") -> DataFrame:
    """Applied rows whose in-stock quantity falls to or below ``threshold`` from above it.

    A key's first applied row raises no alert.
    """
    rows = applied_rows(supply, zone)
    w = Window.partitionBy(*KEY).orderBy(*PULL_ORDER)
    started = F.max(_has_stock().cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)) == 1
    applied = rows.withColumn("_started", started).filter("_started")
    prev = F.lag("quantity_instock").over(w)
    out = applied.select(*KEY, "pull_id", "pulled_at", prev.alias("previous_instock"), "quantity_instock")
    return out.filter((F.col("previous_instock") > threshold) & (F.col("quantity_instock") <= threshold))


def latest_inventory(snapshots: DataFrame) -> DataFrame:
    """Stock-report rows of the latest report date across all reports.

    The latest date is a one-row global aggregate joined back by equality, so
    the scan is read twice but nothing else is shuffled.
    """
    latest = snapshots.agg(F.max("report_date").alias("report_date"))
    return (snapshots.join(F.broadcast(latest), "report_date", "left_semi")
            .select("sku", "report_date", "source_name", "condition_name", "quantity"))
