"""Settlement load: landed settlement pages to the compacted money ledger.

A settlement group (one pay period of one seller account) is pulled from the
marketplace several times while it is open and again when it is restated.  The
newest pull named by a group header is the group's *current pull*; every other
pull, including pulls whose header never landed, is ignored.  Pages can land
twice, so rows sharing ``(pull_id, page_no, pos)`` are copies and count once.

Each item of each shipment, refund or chargeback event becomes one ledger line
with eleven money buckets (:func:`ledger_lines`).  Lines are then compacted to
one row per (group, order, type, SKU) (:func:`compact_ledger`).

Scale notes
-----------
* Current headers are one row per group: an aggregate of the small header
  table, which Spark broadcasts to the event scans while it is small.
* Bucket sums are computed per item with higher-order functions over the
  component arrays (``filter`` + ``aggregate``), inside the scan's projection,
  so only flat lines are shuffled, and of those only the buckets a report uses.
* Duplicate removal and compaction share that one shuffle: lines are hash
  partitioned on ``(group_id, source_order_id)``; the copy key and the
  compaction key both contain those columns, so neither aggregate adds an
  exchange.  The partition key is fine grained, so a hot SKU or a large group
  does not concentrate in one task.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.functions.money import BUCKETS, MONEY, add
from sellerbooks.functions.timecols import local_time, utc_instant

LINE_MONEY = T.DecimalType(23, 2)
#: One item's amount in a bucket: up to 18 digits, which Spark moves, sorts and adds as plain longs.
ITEM_MONEY = T.DecimalType(18, 2)

#: Landed event rows whose lines one task sorts, in about a hundred megabytes.
EVENTS_PER_TASK = 250_000


def line_zero() -> Column:
    """0.00 as a ledger-line amount."""
    return F.lit(0).cast(LINE_MONEY)


ORDER_LIST = "ShipmentEventList"
REFUND_LIST = "RefundEventList"
CHARGEBACK_LIST = "ChargebackEventList"
ADJUSTMENT_LIST = "AdjustmentEventList"

# Adjustment lines carry no order and no marketplace of their own.
NO_ORDER = "NO_ORDER"
ADJUSTMENT_MARKETPLACE = "Amazon.com"

# Charge types with a bucket of their own; any other charge is a product charge.
CHARGE_BUCKETS = {
    "Principal": "product_charges",
    "Tax": "product_charges_tax",
    "ShippingCharge": "shipping_charges",
    "ShippingTax": "shipping_charges_tax",
    "GiftWrap": "giftwrap_charges",
    "GiftWrapTax": "giftwrap_charges_tax",
}

LEDGER_KEY = ["group_id", "source_order_id", "event_type", "sku"]

LEDGER_COLUMNS = [
    "group_id", "event_type", "posted_dt", "source_order_id", "marketplace", "sku", "quantity",
    "currency_code", *BUCKETS, "total",
]


# ---------------------------------------------------------------- headers

def current_headers(groups: DataFrame) -> DataFrame:
    """One header row per group: the one with the latest ``pulled_at`` (ties: larger ``pull_id``)."""
    cols = [c for c in groups.columns if c != "group_id"]
    latest = F.max_by(F.struct(*cols), F.struct("pulled_at", "pull_id")).alias("h")
    return groups.groupBy("group_id").agg(latest).select("group_id", "h.*")


def current_pulls(groups: DataFrame) -> DataFrame:
    """``group_id, pull_id, currency_code, group_start, source_name`` of each group's current pull."""
    return current_headers(groups).select(
        "group_id", "pull_id",
        F.col("original_total.currency").alias("currency_code"),
        "group_start", "source_name", "processing_status",
    )


def group_columns(zone: str = "UTC") -> dict[str, Column]:
    """Columns of the stored group table, from a header row."""
    return {
        "ext_financial_event_group_id": F.col("group_id"),
        "source_name": F.col("source_name"),
        "fund_transfer_dt": local_time("fund_transfer_date", zone),
        "transfer_status": F.col("fund_transfer_status"),
        "processing_status": F.col("processing_status"),
        "event_start_dt": local_time("group_start", zone),
        "event_end_dt": local_time("group_end", zone),
        "trace_id": F.col("trace_id"),
        "account_tail": F.col("account_tail"),
        "beginning_balance": F.col("beginning_balance.amount"),
        "total": F.col("original_total.amount"),
        "currency_code": F.col("original_total.currency"),
        "current_pull_id": F.col("pull_id"),
    }


def settlement_groups_current(groups: DataFrame, zone: str = "UTC") -> DataFrame:
    """Stored state of each settlement group after all landed header pulls are applied.

    Every group reloads from its newest header, so applying the same headers again gives the same rows.
    """
    return current_headers(groups).select(*[c.alias(name) for name, c in group_columns(zone).items()])


def settlement_window(groups: DataFrame, as_of: datetime, end: datetime | None = None,
                      duration: str = "DAY", start: datetime | None = None,
                      reload_ids: list[str] | None = None) -> DataFrame:
    """Groups a load run covers: current headers whose start lies in ``[start, end)``.

    ``start`` defaults to ``end`` minus one day, week or month; a start after
    ``as_of`` is an error.  ``reload_ids`` keeps only the listed group ids.
    """
    end = end or as_of
    if start is None:
        step = duration.upper()
        if step == "DAY":
            start = end - timedelta(days=1)
        elif step == "WEEK":
            start = end - timedelta(weeks=1)
        elif step == "MONTH":
            month = end.month - 1 or 12
            year = end.year - (1 if end.month == 1 else 0)
            day = min(end.day, [31, 29 if year % 4 == 0 and (year % 100 or year % 400 == 0) else 28,
                                31, 30, 31, 30, 31, 31, 30, 31, 30, 31][month - 1])
            start = end.replace(year=year, month=month, day=day)
        else:
            raise ValueError(f"duration must be DAY, WEEK or MONTH, not {duration!r}")
    if start > as_of:
        raise ValueError(f"window start {start} is after the current time {as_of}")
    h = current_headers(groups)
    out = h.filter((F.col("group_start") >= utc_instant(start)) & (F.col("group_start") < utc_instant(end)))
    if reload_ids is not None:
        out = out.filter(F.col("group_id").isin(list(reload_ids)))
    return out.select("group_id", "group_start", "processing_status", "pull_id")


# ---------------------------------------------------------------- events of current pulls

def events_of_current_pulls(events: DataFrame, pulls: DataFrame) -> DataFrame:
    """Event rows of current pulls, each landed page row once, with the group currency.

    Rows are hash partitioned on ``(group_id, order_id)``, which the copy key refines.
    """
    cur = pulls.select("group_id", "pull_id", "currency_code")
    joined = events.join(cur, ["group_id", "pull_id"], "inner")
    return (joined.repartition("group_id", "order_id")
            .dropDuplicates(["group_id", "order_id", "pull_id", "page_no", "pos"]))


def adjustments_of_current_pulls(adjustments: DataFrame, pulls: DataFrame) -> DataFrame:
    cur = pulls.select("group_id", "pull_id", "currency_code", "group_start")
    return (adjustments.join(cur, ["group_id", "pull_id"], "inner")
            .dropDuplicates(["pull_id", "page_no", "pos"]))


# ---------------------------------------------------------------- classification

def _bucket_sum(components: Column, pick=None) -> Column:
    """Sum of ``amount`` over the components that ``pick`` selects, or all; nulls count 0."""
    chosen = components if pick is None else F.filter(components, pick)
    return F.aggregate(
        chosen, F.lit(0).cast(ITEM_MONEY),
        lambda acc, c: (acc + F.coalesce(c["amount"], F.lit(0).cast(MONEY))).cast(ITEM_MONEY))


def item_buckets(item: Column, list_kind: Column) -> dict[str, Column]:
    """The eleven money buckets of one settlement item, as ``decimal(18,2)``.

    Every component falls into one bucket.  Each bucket tests only for its own
    types, as the tests run once per component and bucket.
    """
    is_order = list_kind == F.lit(ORDER_LIST)
    not_order = ~F.coalesce(is_order, F.lit(False))
    is_chargeback = list_kind == F.lit(CHARGEBACK_LIST)
    fees, charges = item["fees"], item["charges"]

    def charge_is(name: str):
        return lambda c: c["charge_type"] == name

    def product_charge(c: Column) -> Column:
        kind = c["charge_type"]
        elsewhere = kind.isin([t for t in CHARGE_BUCKETS if t != "Principal"]) | ((kind == "ReturnShipping") & not_order)
        return ~F.coalesce(elsewhere, F.lit(False))

    def fba_fee(c: Column) -> Column:
        return c["fee_type"].startswith("FBA") | ((c["fee_type"] == "ShippingChargeback") & not_order)

    def selling_fee(c: Column) -> Column:
        return (c["fee_type"] == "Commission") | ((c["fee_type"] == "RefundCommission") & not_order)

    out = {bucket: _bucket_sum(charges, charge_is(name)) for name, bucket in CHARGE_BUCKETS.items()}
    out["product_charges"] = _bucket_sum(charges, product_charge)
    out["shipping_charges"] = _bucket_sum(
        charges, lambda c: (c["charge_type"] == "ShippingCharge") | ((c["charge_type"] == "ReturnShipping") & not_order))
    withheld = _bucket_sum(item["taxes_withheld"])
    out["marketplace_facilitator_tax"] = F.when(is_chargeback, F.lit(0).cast(ITEM_MONEY)).otherwise(withheld)
    out["promotional_rebates"] = _bucket_sum(item["promotions"])
    out["selling_fees"] = _bucket_sum(fees, selling_fee)
    out["fba_fees"] = _bucket_sum(fees, fba_fee)
    out["other_fees"] = _bucket_sum(fees, lambda c: ~F.coalesce(selling_fee(c) | fba_fee(c), F.lit(False)))
    return {b: out[b] for b in BUCKETS}


def _with_total(buckets: dict[str, Column]) -> list[Column]:
    total = buckets[BUCKETS[0]]
    for b in BUCKETS[1:]:
        total = total + buckets[b]
    return [buckets[b].alias(b) for b in BUCKETS] + [total.cast(LINE_MONEY).alias("total")]


def event_lines(events_current: DataFrame) -> DataFrame:
    """One line per item of each shipment, refund or chargeback event row (before compaction)."""
    exploded = events_current.select(
        "group_id", "pull_id", "page_no", "pos", "currency_code",
        F.col("event_list").alias("list_kind"), "posted_date",
        F.col("order_id").alias("source_order_id"),
        F.col("marketplace_name").alias("marketplace"),
        F.posexplode("items").alias("item_pos", "item"),
    )
    kind = F.col("list_kind")
    event_type = (F.when(kind == ORDER_LIST, "Order")
                  .when(kind.isin(REFUND_LIST, CHARGEBACK_LIST), "Refund"))
    return exploded.select(
        "group_id", "pull_id", "page_no", "pos", "item_pos", "list_kind",
        event_type.alias("event_type"), "posted_date", "source_order_id", "marketplace",
        F.col("item.seller_sku").alias("sku"), F.col("item.quantity").alias("quantity"),
        "currency_code",
        *_with_total(item_buckets(F.col("item"), kind)),
    )


def adjustment_lines(adjustments_current: DataFrame) -> DataFrame:
    """One line per item of each adjustment that has items: only ``other_fees`` is set."""
    exploded = adjustments_current.select(
        "group_id", "pull_id", "page_no", "pos", "currency_code",
        "adjustment_type", "posted_date", F.posexplode("items").alias("item_pos", "item"),
    )
    amount = F.coalesce(F.col("item.total_amount"), F.lit(0).cast(MONEY)).cast(LINE_MONEY)
    buckets = {b: line_zero() for b in BUCKETS}
    buckets["other_fees"] = amount
    return exploded.select(
        "group_id", "pull_id", "page_no", "pos", "item_pos",
        F.lit(ADJUSTMENT_LIST).alias("list_kind"),
        F.col("adjustment_type").alias("event_type"), "posted_date",
        F.lit(NO_ORDER).alias("source_order_id"), F.lit(ADJUSTMENT_MARKETPLACE).alias("marketplace"),
        F.col("item.seller_sku").alias("sku"), F.col("item.quantity").alias("quantity"),
        "currency_code",
        *_with_total(buckets),
    )


def spread_lines(lines: DataFrame, events: DataFrame, *keys: str, per_task: int | None = None) -> DataFrame:
    """Lines of ``events``, hash partitioned on ``keys``, which should be as fine as an order.

    Large inputs get a number of partitions that grows with them, so a task sorts no more lines whatever
    the session's number is.  ``per_task`` is for landed rows that hold more lines than settlement events.
    Counting landed rows reads no column.
    """
    parts = -(-events.count() // (per_task or EVENTS_PER_TASK))
    if parts > lines.sparkSession.sparkContext.defaultParallelism:
        return lines.repartition(parts, *keys)
    return lines.repartition(*keys)


def current_event_lines(events: DataFrame, pulls: DataFrame) -> DataFrame:
    """The event lines of current pulls, each landed item once."""
    cur = pulls.select("group_id", "pull_id", "currency_code")
    lines = event_lines(events.join(cur, ["group_id", "pull_id"])).drop("total")
    # Copies agree in every column.  One sort that starts with the ledger key finds them and serves the
    # compaction too, so a task holds its lines once and not in a hash table for each step.
    described = [c for c in lines.columns if c not in BUCKETS and c not in LEDGER_KEY]
    copies = Window.partitionBy(*LEDGER_KEY, *described).orderBy("item_pos")
    once = (spread_lines(lines, events, "group_id", "source_order_id")
            .withColumn("copy", F.row_number().over(copies)).where("copy = 1").drop("copy"))
    return once.withColumn("total", add(*BUCKETS).cast(LINE_MONEY))


LINE_COLUMNS = [
    "group_id", "pull_id", "page_no", "pos", "list_kind", "event_type", "posted_date",
    "source_order_id", "marketplace", "sku", "quantity", "currency_code", *BUCKETS, "total",
]


def ledger_lines(groups: DataFrame, events: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Classified lines of the current pulls, before compaction, in the ledger-line shape."""
    pulls = current_pulls(groups)
    ev = current_event_lines(events, pulls)
    adj = adjustment_lines(adjustments_of_current_pulls(adjustments, pulls))
    # The adjustments' wider amounts give the union its types.
    return ev.select(*LINE_COLUMNS).unionByName(adj.select(*LINE_COLUMNS))


# ---------------------------------------------------------------- currency check

#: The money components of a settlement item.
COMPONENTS = ["fees", "charges", "promotions", "taxes_withheld"]


def currency_violations(groups: DataFrame, events: DataFrame) -> DataFrame:
    """Groups whose event components use a currency other than the group total's.

    One row per ``(group_id, bad_currency)``; a null on either side counts as
    different, and a null ``bad_currency`` is its own row.
    """
    pulls = current_pulls(groups)
    cur = events_of_current_pulls(events, pulls)
    return _violations_from_events(cur)


def _foreign_currencies(events_with_currency: DataFrame) -> DataFrame:
    """One row per component whose currency differs from its group's: ``group_id, currency_code, bad_currency``."""
    g = F.col("currency_code")

    def currencies(field: str) -> Column:
        return F.transform(F.col(f"item.{field}"), lambda c: c["currency"])

    per_item = events_with_currency.select(
        "group_id", "currency_code", F.explode("items").alias("item"))
    all_ccy = F.concat(*[F.coalesce(currencies(f), F.array().cast("array<string>"))
                         for f in COMPONENTS])
    bad = F.filter(all_ccy, lambda c: c.isNull() | g.isNull() | (c != g))
    return per_item.select("group_id", "currency_code", F.explode(bad).alias("bad_currency"))


def groups_with_foreign_currency(events: DataFrame, pulls: DataFrame) -> DataFrame:
    """Group ids the currency check holds back.

    Copies of a landed row do not change whether a group fails, so this pass
    skips duplicate removal.  It looks at each row of the current pulls up to
    its first foreign amount and reduces them map-side to distinct group ids.
    """
    cur = events.join(pulls.select("group_id", "pull_id", "currency_code"), ["group_id", "pull_id"], "inner")
    g = F.col("currency_code")

    def is_foreign(component: Column) -> Column:
        return F.coalesce(component["currency"] != g, F.lit(True))

    def has_foreign(item: Column) -> Column:
        found = [F.coalesce(F.exists(item[f], is_foreign), F.lit(False)) for f in COMPONENTS]
        return found[0] | found[1] | found[2] | found[3]

    return cur.where(F.exists("items", has_foreign)).select("group_id").distinct()


def _violations_from_events(events_current: DataFrame) -> DataFrame:
    return (_foreign_currencies(events_current)
            .groupBy("group_id", "bad_currency")
            .agg(F.first("currency_code").alias("group_currency"),
                 F.count(F.lit(1)).alias("component_count"))
            .select("group_id", "group_currency", "bad_currency", "component_count"))


# ---------------------------------------------------------------- compaction

def compact_ledger(lines: DataFrame, zone: str = "UTC") -> DataFrame:
    """Sum lines per (group, order, type, SKU); date and marketplace come from the first line.

    Arrival order is ``(page_no, pos)`` with refund-list lines before
    chargeback-list lines.  Lines without a SKU are left out.
    """
    arrival = F.struct(
        F.when(F.col("list_kind") == CHARGEBACK_LIST, 1).otherwise(0), "page_no", "pos", "item_pos")
    first = F.min_by(F.struct(local_time("posted_date", zone).alias("posted_dt"), "marketplace"), arrival)
    sums = [F.sum(b).cast(LINE_MONEY).alias(b) for b in BUCKETS]
    out = (lines.filter(F.col("sku").isNotNull())
           .groupBy(*LEDGER_KEY)
           .agg(first.alias("first"), F.sum("quantity").alias("quantity"),
                F.max("currency_code").alias("currency_code"), *sums)
           # Every key has a first line.  Asking for it in each report keeps the aggregate on sorted lines, which
           # holds one key at a time; sums alone would go to hash tables of all keys.
           .filter(F.col("first").isNotNull()))
    return out.select(
        "group_id", "event_type", "first.posted_dt", "source_order_id", "first.marketplace",
        "sku", "quantity", "currency_code", *BUCKETS, add(*BUCKETS).cast(LINE_MONEY).alias("total"))


def settlement_ledger(groups: DataFrame, events: DataFrame, adjustments: DataFrame,
                      zone: str = "UTC", held: DataFrame | None = None) -> DataFrame:
    """The compacted money ledger of all current pulls, without groups that fail the currency check.

    ``held`` gives the ids of those groups, where the caller has found them already.
    """
    pulls = current_pulls(groups)
    # One id per group at most.  Sent to all tasks, they spare the ledger a shuffle into a few large groups.
    bad_groups = F.broadcast(held if held is not None else groups_with_foreign_currency(events, pulls))
    ev = current_event_lines(events, pulls).select(*LINE_COLUMNS, "item_pos")
    adj = adjustment_lines(adjustments_of_current_pulls(adjustments, pulls)).select(
        *LINE_COLUMNS, "item_pos")
    # Event lines are already partitioned on a prefix of the ledger key; they are
    # compacted on their own so that partitioning is kept.  Adjustment lines
    # never share a key with them (their order id is NO_ORDER).
    ledger = compact_ledger(ev, zone).unionByName(compact_ledger(adj, zone))
    return ledger.join(bad_groups, "group_id", "left_anti").select(*LEDGER_COLUMNS)


def quarantined_lines(groups: DataFrame, events: DataFrame, adjustments: DataFrame) -> DataFrame:
    """Lines held out of the ledger because they have no SKU."""
    return ledger_lines(groups, events, adjustments).filter(F.col("sku").isNull())


# ---------------------------------------------------------------- expense events

EXPENSE_EVENT_COLUMNS = ["feg_id", "expense_dt", "type", "description", "total", "currency_code"]


def settlement_expense_events(groups: DataFrame, adjustments: DataFrame, fees: DataFrame,
                              ads: DataFrame, zone: str = "UTC") -> DataFrame:
    """Marketplace expense events of each group's current pull.

    Item-less adjustments by (group, time, type); service fee components by
    (group, group start, fee type); advertising invoices by (group, local time) as
    type ``Advertising`` with the sorted distinct invoice ids as description.
    The union is summed again per (group, time, type).
    """
    pulls = current_pulls(groups)
    cur = pulls.select("group_id", "pull_id", "currency_code", "group_start")
    zero = F.lit(0).cast(MONEY)

    adj = (adjustments.filter(F.col("items").isNull() | (F.size("items") == 0))
           .join(cur, ["group_id", "pull_id"], "inner")
           .dropDuplicates(["pull_id", "page_no", "pos"])
           .groupBy("group_id", "posted_date", "adjustment_type")
           .agg(F.sum(F.coalesce("amount", zero)).alias("total"),
                F.max("currency_code").alias("currency_code"))
           .select(F.col("group_id").alias("feg_id"), local_time("posted_date", zone).alias("expense_dt"),
                   F.col("adjustment_type").alias("type"),
                   F.col("adjustment_type").alias("description"), "total", "currency_code"))

    fee = (fees.join(cur, ["group_id", "pull_id"], "inner")
           .dropDuplicates(["pull_id", "page_no", "pos"])
           .select("group_id", "group_start", "currency_code", F.explode("fees").alias("f"))
           .groupBy("group_id", "group_start", F.col("f.fee_type").alias("fee_type"))
           .agg(F.sum(F.coalesce("f.amount", zero)).alias("total"),
                F.max("currency_code").alias("currency_code"))
           .select(F.col("group_id").alias("feg_id"), local_time("group_start", zone).alias("expense_dt"),
                   F.col("fee_type").alias("type"), F.col("fee_type").alias("description"),
                   "total", "currency_code"))

    adv = (ads.join(cur, ["group_id", "pull_id"], "inner")
           .dropDuplicates(["pull_id", "page_no", "pos"])
           .groupBy("group_id", local_time("posted_date", zone).alias("expense_dt"))
           .agg(F.sum(F.coalesce("transaction_value", zero)).alias("total"),
                F.array_join(F.array_sort(F.collect_set("invoice_id")), ", ").alias("description"),
                F.max("currency_code").alias("currency_code"))
           .select(F.col("group_id").alias("feg_id"), "expense_dt",
                   F.lit("Advertising").alias("type"), "description", "total", "currency_code"))

    union = adj.unionByName(fee).unionByName(adv)
    return (union.groupBy("feg_id", "expense_dt", "type")
            .agg(F.max("description").alias("description"),
                 F.sum("total").cast(LINE_MONEY).alias("total"),
                 F.max("currency_code").alias("currency_code"))
            .select(*EXPENSE_EVENT_COLUMNS))
