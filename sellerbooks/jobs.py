"""Runnable jobs: each takes a Spark session and the folder of landed inputs.

Every function reads the landed Parquet tables under ``root`` (see
:mod:`sellerbooks.sources.landed`), derives the warehouse tables it needs and
returns the job's result as a lazy DataFrame.  Parameters that stand for
"now" default to the newest landed pull, and a SKU parameter defaults to the
busiest SKU, so a rerun over the same input gives the same rows.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.timecols import local_time
from sellerbooks.operators import catalog as cat
from sellerbooks.operators import costs as cst
from sellerbooks.operators import inbound as inb
from sellerbooks.operators import inventory as inv
from sellerbooks.operators import orders as ordr
from sellerbooks.operators import settlement as stl
from sellerbooks.plans import (
    audits,
    bookkeeping,
    expense_reports,
    export,
    models,
    planning,
    profit,
    sales,
    stock,
    stocktaking,
)
from sellerbooks.plans.books import Books

EVENT_TABLES = ("settlement_events", "adjustment_events", "fee_events", "ads_payments")


def _local_as_of(b: Books, as_of: datetime | None) -> datetime:
    return as_of or b.settled_as_of()


def _sku(b: Books, sku: str | None) -> str | None:
    return sku if sku is not None else b.busiest_sku()


def _latest_expense_month(b: Books) -> tuple[int, int]:
    row = b.expenses.agg(F.max("expense_datetime").alias("t")).first()
    t = row["t"] or datetime(1970, 1, 1)
    return t.year, t.month


def _order_feed_as_of(b: Books) -> datetime:
    """Newest order-feed pull time, as a UTC wall-clock instant."""
    return b["order_feed"].agg(F.max(local_time("pulled_at", "UTC")).alias("t")).first()["t"]


# ------------------------------------------------------------------ settlement load

def settlement_ledger(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Compacted money ledger: one line per group, order, type and SKU of each group's current pull."""
    return Books(spark, root, zone).ledger


def ledger_lines(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Classified lines of every settlement item of the current pulls, before compaction."""
    return Books(spark, root, zone).ledger_lines


def settlement_groups_current(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Stored state of every settlement group after all landed header pulls."""
    return Books(spark, root, zone).groups


def settlement_expense_events(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Marketplace expense events per group, time and type (adjustments, service fees, advertising)."""
    return Books(spark, root, zone).expense_events


def currency_violations(spark: SparkSession, root: str) -> DataFrame:
    """Groups whose event components use another currency than the group total; they are held back."""
    b = Books(spark, root)
    return stl.currency_violations(b["event_groups"], b["settlement_events"])


def settlement_window(spark: SparkSession, root: str, end: datetime | None = None, duration: str = "DAY",
                      start: datetime | None = None, reload_ids: list[str] | None = None,
                      as_of: datetime | None = None) -> DataFrame:
    """Settlement groups a load run covers: started in ``[start, end)``, optionally only listed ids."""
    b = Books(spark, root)
    if as_of is None:
        as_of = b["event_groups"].agg(F.max(local_time("pulled_at", "UTC")).alias("t")).first()["t"]
    return stl.settlement_window(b["event_groups"], as_of, end, duration, start, reload_ids)


def sku_orders_view(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Order and refund lines of the ledger in report form."""
    return Books(spark, root, zone).sku_orders


def promotion_summary(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Promotion cost per month and promotion type from settled orders and refunds."""
    b = Books(spark, root, zone)
    pulls = stl.current_pulls(b["event_groups"])
    return sales.promotion_summary(stl.events_of_current_pulls(b["settlement_events"], pulls), zone)


# ------------------------------------------------------------------ catalog, costs, expenses

def sku_catalog_load(spark: SparkSession, root: str) -> DataFrame:
    """SKU table from the uploaded catalog files (last valid line per SKU)."""
    return Books(spark, root).catalog


def case_pack_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Vendor SKU and case pack size per SKU from six-field catalog lines."""
    return cat.case_packs(Books(spark, root)["catalog_lines"])


def sku_audit_stamps(spark: SparkSession, root: str, user: str = "loader") -> DataFrame:
    """Creation and latest-change stamps of each SKU over the catalog file loads."""
    return cat.sku_audit_stamps(Books(spark, root)["catalog_lines"], user)


def sku_cost_load(spark: SparkSession, root: str) -> DataFrame:
    """Effective-dated cost versions from the uploaded cost files."""
    return Books(spark, root).costs


def expense_load(spark: SparkSession, root: str) -> DataFrame:
    """Accepted hand-entered expenses (validated, repeats skipped)."""
    return Books(spark, root).expenses


def ensure_skus(spark: SparkSession, root: str) -> DataFrame:
    """SKU table with placeholders for SKUs the feeds mention but the catalog lacks."""
    return Books(spark, root).skus


def vendor_list(spark: SparkSession, root: str) -> DataFrame:
    """Vendor dimension: every vendor of the SKU table plus ``Unknown``."""
    return cat.vendor_list(Books(spark, root).skus)


# ------------------------------------------------------------------ cost join and profit

def effective_cost_join(spark: SparkSession, root: str, boundary: str = "strict") -> DataFrame:
    """Order and refund lines with the unit cost in force at their time."""
    b = Books(spark, root)
    return profit.effective_cost_join(b.sku_orders, b.costs, boundary)


def monthly_pl(spark: SparkSession, root: str, boundary: str = "strict", zone: str = "UTC") -> DataFrame:
    """Monthly profit and loss: sales, fees, cost of goods, expenses, overhead and net income."""
    b = Books(spark, root, zone)
    return profit.monthly_pl(b.sku_orders, b.costs, b.expenses, boundary)


def monthly_pl_inclusive(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Monthly profit and loss with the cost boundary closed (sales on a version's last day keep their cost)."""
    return monthly_pl(spark, root, "inclusive", zone)


def sku_monthly_pl(spark: SparkSession, root: str) -> DataFrame:
    """Margin per SKU and month."""
    b = Books(spark, root)
    return profit.sku_monthly_pl(b.sku_orders, b.costs)


def sku_monthly_detail(spark: SparkSession, root: str, sku: str | None = None) -> DataFrame:
    """Monthly margin history of one SKU."""
    b = Books(spark, root)
    return profit.sku_monthly_pl(b.sku_orders, b.costs, _sku(b, sku))


def sku_margin_trend(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month change of each SKU's net income."""
    b = Books(spark, root)
    return profit.sku_margin_trend(profit.sku_monthly_pl(b.sku_orders, b.costs))


def account_monthly_pl(spark: SparkSession, root: str) -> DataFrame:
    """Monthly margin per seller account."""
    b = Books(spark, root)
    groups = b.groups.select(F.col("ext_financial_event_group_id").alias("group_id"), "source_name")
    lines = b.ledger.join(groups, "group_id", "inner")
    return profit.account_monthly_pl(profit.sku_orders_view(lines, keep=["source_name"]), b.costs)


def vendor_monthly_pl(spark: SparkSession, root: str) -> DataFrame:
    """Monthly margin per vendor."""
    b = Books(spark, root)
    return profit.vendor_monthly_pl(b.sku_orders, b.costs, b.catalog)


def cost_gap_lines(spark: SparkSession, root: str) -> DataFrame:
    """Order and refund lines lost only to the strict cost boundary."""
    b = Books(spark, root)
    return profit.cost_gap_lines(b.sku_orders, b.costs)


def orders_missing_cost(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines that no cost version covers."""
    b = Books(spark, root)
    return profit.orders_missing_cost(b.ledger, b.costs)


def skus_missing_cost(spark: SparkSession, root: str) -> DataFrame:
    """Distinct SKUs with ledger lines that no cost version covers."""
    b = Books(spark, root)
    return profit.skus_missing_cost(b.ledger, b.costs)


def inventory_missing_cost(spark: SparkSession, root: str) -> DataFrame:
    """Stocked SKUs with no cost version at all."""
    b = Books(spark, root)
    return profit.inventory_missing_cost(b.inventory, b.costs)


def sku_cost_history(spark: SparkSession, root: str, sku: str | None = None) -> DataFrame:
    """Every cost version of one SKU, by default the one with the most versions (ties: smallest SKU)."""
    costs = Books(spark, root).costs
    if sku is None:
        row = costs.groupBy("sku").count().orderBy(F.desc("count"), "sku").first()
        sku = row["sku"] if row else None
    return profit.sku_cost_history(costs, sku)


def sku_order_lines(spark: SparkSession, root: str, sku: str | None = None) -> DataFrame:
    """All order and refund lines of one SKU in time order."""
    b = Books(spark, root)
    return profit.sku_order_lines(b.sku_orders, _sku(b, sku))


def sku_profile(spark: SparkSession, root: str, sku: str | None = None) -> DataFrame:
    """One SKU with its description, vendor and vendor description."""
    b = Books(spark, root)
    return audits.sku_profile(b.skus, cat.vendor_list(b.skus), _sku(b, sku))


# ------------------------------------------------------------------ sales and fees

def rolling_sales(spark: SparkSession, root: str, as_of: datetime | None = None, days: int = 30) -> DataFrame:
    """Daily sales of the last 30 days with trailing 7- and 30-row sums and means."""
    b = Books(spark, root)
    return sales.rolling_sales(b.ledger, _local_as_of(b, as_of), days)


def top_sales_days(spark: SparkSession, root: str, n: int = 50) -> DataFrame:
    """Best sales days of all time, numbered from the best."""
    return sales.top_sales_days(Books(spark, root).ledger, n)


def daily_sales_by_marketplace(spark: SparkSession, root: str) -> DataFrame:
    """Daily gross sales, sold units and orders per marketplace."""
    return sales.daily_sales_by_marketplace(Books(spark, root).ledger)


def facilitator_tax_summary(spark: SparkSession, root: str) -> DataFrame:
    """Sales tax collected and withheld per month and marketplace."""
    return sales.facilitator_tax_summary(Books(spark, root).ledger)


def approx_distinct_orders_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-estimated distinct orders per month and marketplace."""
    return sales.approx_distinct_orders_by_month(Books(spark, root).ledger)


def approx_top_skus(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Heaviest-selling SKUs by ordered units."""
    return sales.approx_top_skus(Books(spark, root).ledger, k)


def weekly_units_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Net units and orders per SKU and week."""
    return sales.weekly_units_by_sku(Books(spark, root).sku_orders)


def fee_rate_by_sku_month(spark: SparkSession, root: str) -> DataFrame:
    """Fee rates per SKU and month."""
    return sales.fee_rate_by_sku_month(Books(spark, root).sku_orders)


def refund_rate_by_sku(spark: SparkSession, root: str) -> DataFrame:
    """Refunded share of sold units per SKU."""
    return sales.refund_rate_by_sku(Books(spark, root).sku_orders)


def fee_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose commission rate departs from the SKU's usual rate."""
    return sales.fee_anomalies(Books(spark, root).sku_orders)


def advertising_cost_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Monthly advertising spend against product sales."""
    b = Books(spark, root)
    return sales.advertising_cost_ratio(b.expense_events, b.sku_orders)


def storage_fee_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Monthly storage and inbound-transport fees by fee type."""
    return sales.storage_fee_by_month(Books(spark, root).expense_events)


def inbound_fees(spark: SparkSession, root: str) -> DataFrame:
    """Total inbound-related marketplace fees by fee type."""
    return sales.inbound_fees(Books(spark, root).expense_events)


# ------------------------------------------------------------------ expenses and taxes

def monthly_expenses(spark: SparkSession, root: str, year: int | None = None, month: int | None = None) -> DataFrame:
    """One month's entered expenses by type and description (default: the latest month entered)."""
    b = Books(spark, root)
    if year is None or month is None:
        year, month = _latest_expense_month(b)
    return expense_reports.monthly_expenses(b.expenses, year, month)


def salary_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All salary expenses in time order."""
    return expense_reports.salary_ledger(Books(spark, root).expenses)


def tax_sga(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """Salary and rent by month and type for one tax year (default: the latest year entered)."""
    b = Books(spark, root)
    return expense_reports.tax_sga(b.expenses, year or _latest_expense_month(b)[0])


def tax_expenses(spark: SparkSession, root: str, year: int | None = None) -> DataFrame:
    """All expenses of one tax year by month and type (default: the latest year entered)."""
    b = Books(spark, root)
    return expense_reports.tax_expenses(b.expenses, b.expense_events, year or _latest_expense_month(b)[0])


# ------------------------------------------------------------------ inventory and stock

def inventory_load(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Current stock per seller account and SKU after all supply pulls."""
    return Books(spark, root, zone).inventory


def active_listings(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Active listing (listing id and channel) of each SKU."""
    return inv.active_listings(Books(spark, root, zone)["supply_reports"], zone)


def inventory_change_history(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Effective-dated stock versions per seller account and SKU."""
    return inv.inventory_change_history(Books(spark, root, zone)["supply_reports"], zone)


def stock_out_days(spark: SparkSession, root: str, start_date=None, end_date=None) -> DataFrame:
    """Days each SKU had no sellable stock in an account (default: the whole span of pulls)."""
    b = Books(spark, root)
    supply = b["supply_reports"]
    if start_date is None or end_date is None:
        span = supply.agg(F.min(F.to_date(local_time("pulled_at", "UTC"))).alias("a"),
                          F.max(F.to_date(local_time("pulled_at", "UTC"))).alias("b")).first()
        start_date = start_date or span["a"]
        end_date = end_date or span["b"]
    return inv.stock_out_days(inv.inventory_change_history(supply), start_date, end_date)


def latest_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Stock-report rows of the latest report date."""
    return inv.latest_inventory(Books(spark, root)["stock_reports"])


def inventory_valuation(spark: SparkSession, root: str) -> DataFrame:
    """Current stock valued at the open cost version."""
    b = Books(spark, root)
    return stock.inventory_valuation(b.inventory, b.costs)


def sku_performance(spark: SparkSession, root: str, as_of: datetime | None = None, days: int = 180) -> DataFrame:
    """Six-month performance of active SKUs with weekly velocity and weeks of cover."""
    b = Books(spark, root)
    return stock.sku_performance(b.sku_orders, b.costs, inv.active_listings(b["supply_reports"]),
                                 inv.latest_inventory(b["stock_reports"]), _local_as_of(b, as_of), days)


def replenishment(spark: SparkSession, root: str, as_of: datetime | None = None, days: int = 180) -> DataFrame:
    """Reorder view for all SKUs per cost in force and stock row."""
    b = Books(spark, root)
    return stock.replenishment(b.sku_orders, b.costs, inv.latest_inventory(b["stock_reports"]),
                               _local_as_of(b, as_of), days)


def reorder_quantities(spark: SparkSession, root: str, as_of: datetime | None = None,
                       target_weeks: int = 12) -> DataFrame:
    """Units to reorder per SKU to reach the target weeks of cover, in case packs."""
    b = Books(spark, root)
    return stock.reorder_quantities(b.sku_orders, b.inventory, b.inbound_shipments, b.inbound_items,
                                    cat.case_packs(b["catalog_lines"]), _local_as_of(b, as_of), target_weeks)


def low_stock_alerts(spark: SparkSession, root: str, threshold: int = 5) -> DataFrame:
    """Alerts when a SKU's in-stock quantity falls to or below ``threshold``."""
    return inv.low_stock_alerts(Books(spark, root)["supply_reports"], threshold)


# ------------------------------------------------------------------ inbound

def inbound_load(spark: SparkSession, root: str, statuses=inb.ALL_STATUSES) -> DataFrame:
    """One row per inbound shipment with its latest applied status."""
    return inb.inbound_shipments(Books(spark, root)["inbound_feed"], statuses)


def inbound_items(spark: SparkSession, root: str, statuses=inb.ALL_STATUSES) -> DataFrame:
    """Quantities per inbound shipment and SKU."""
    return inb.inbound_items(Books(spark, root)["inbound_feed"], statuses)


def inbound_units(spark: SparkSession, root: str) -> DataFrame:
    """Total units shipped and received over all inbound shipments."""
    b = Books(spark, root)
    return inb.inbound_units(b.inbound_shipments, b.inbound_items)


def inbound_receipt_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Units shipped but not received per closed shipment and SKU."""
    b = Books(spark, root)
    return inb.inbound_receipt_gaps(b.inbound_shipments, b.inbound_items)


def shipment_status_history(spark: SparkSession, root: str) -> DataFrame:
    """First and last sighting of each shipment status."""
    return inb.shipment_status_history(Books(spark, root)["inbound_feed"])


def shipment_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """Inbound lead time per destination and month."""
    return inb.shipment_lead_time(Books(spark, root)["inbound_feed"])


# ------------------------------------------------------------------ orders

def order_pull(spark: SparkSession, root: str, end: datetime | None = None, start: datetime | None = None,
               statuses=None, channels=None, marketplaces=None) -> DataFrame:
    """Orders and items created in a window (default: the seven days before the newest pull)."""
    b = Books(spark, root)
    return ordr.order_pull(b["order_feed"], end or _order_feed_as_of(b), start, statuses, channels, marketplaces)


def order_totals(spark: SparkSession, root: str, **params) -> DataFrame:
    """Distinct orders and ordered units of an order pull."""
    return ordr.order_totals(order_pull(spark, root, **params))


def order_states(spark: SparkSession, root: str) -> DataFrame:
    """Latest state of every order."""
    return ordr.order_state_table(Books(spark, root)["order_feed"])


def fulfilment_channel_mix(spark: SparkSession, root: str) -> DataFrame:
    """Orders, units and value per month, fulfilment channel and status."""
    return ordr.fulfilment_channel_mix(order_states(spark, root))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate order-value percentiles per month."""
    return ordr.order_value_quantiles(order_states(spark, root))


def unsettled_orders(spark: SparkSession, root: str, as_of: datetime | None = None, grace_days: int = 14) -> DataFrame:
    """Shipped orders without a settled order line after the grace period."""
    b = Books(spark, root)
    return ordr.unsettled_orders(ordr.order_state_table(b["order_feed"]), b.ledger,
                                 as_of or _order_feed_as_of(b), grace_days)


# ------------------------------------------------------------------ rejects and quarantine

def catalog_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Catalog lines the catalog load rejects, with file name, line number and reason."""
    return cat.catalog_rejects(Books(spark, root)["catalog_lines"])


def cost_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Cost-file lines the cost load rejects (format, unknown SKU), with file name, line number and reason."""
    b = Books(spark, root)
    return cst.cost_changes(b["cost_lines"], b.catalog)[1]


def expense_rejects(spark: SparkSession, root: str) -> DataFrame:
    """Hand-entered expenses the expense load rejects, with the reason."""
    from sellerbooks.operators.expenses import expense_rejects as rejects
    return rejects(Books(spark, root)["expense_entries"]).select(
        "entry_id", "entered_at", "source_name", "expense_datetime", "type", "description", "total", "reason")


def inventory_rejects(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Winning supply rows held back because a quantity is missing."""
    return inv.rejected_rows(Books(spark, root, zone)["supply_reports"], zone)


def quarantined_ledger_lines(spark: SparkSession, root: str) -> DataFrame:
    """Settlement lines of current pulls held out of the ledger because they have no SKU."""
    b = Books(spark, root)
    return stl.quarantined_lines(b["event_groups"], b["settlement_events"], b["adjustment_events"])


# ------------------------------------------------------------------ learned views and export

def demand_forecast(spark: SparkSession, root: str, as_of: datetime | None = None, horizon: int = 8,
                    alpha: float = 0.3) -> DataFrame:
    """Weekly net-unit forecast per SKU for the coming weeks (exponential smoothing)."""
    b = Books(spark, root)
    return models.demand_forecast(b.sku_orders, _local_as_of(b, as_of), horizon, alpha)


def refund_risk_model(spark: SparkSession, root: str, as_of: datetime | None = None) -> DataFrame:
    """Refund probability of each recent order line, learned from older orders and refunds."""
    b = Books(spark, root)
    states = ordr.order_state_table(b["order_feed"])
    return models.refund_risk_scores(b.sku_orders, states, _local_as_of(b, as_of))


def sku_sales_clusters(spark: SparkSession, root: str, k: int = 6) -> DataFrame:
    """SKU segments with similar monthly sales shape, volume, volatility and refund level."""
    return models.sku_sales_segments(Books(spark, root).sku_orders, k)


def export_report(spark: SparkSession, root: str, layout: str = "fixed",
                  report: Callable[[SparkSession, str], DataFrame] = monthly_pl,
                  order_by: list[str] | None = None) -> DataFrame:
    """Any report as formatted text lines (fixed-width or HTML), money as dollars.

    ``report`` is a job of this module, by default the monthly profit and loss.
    Lines come in the order of ``order_by``, by default the report's first two columns.
    """
    rows = report(spark, root)
    money = [f.name for f in rows.schema.fields if f.dataType.typeName() == "decimal" and f.dataType.scale == 2]
    return export.export_report(rows, dict.fromkeys(money, "usd"), layout, order_by=order_by or rows.columns[:2])


# ------------------------------------------------------------------ audits

def clawbacks(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines of clawback adjustments."""
    return audits.clawbacks(Books(spark, root).ledger)


def non_order_events(spark: SparkSession, root: str) -> DataFrame:
    """Ledger lines that are neither orders nor refunds."""
    return audits.non_order_events(Books(spark, root).ledger)


def unknown_skus(spark: SparkSession, root: str) -> DataFrame:
    """Placeholder SKUs that still need catalog data."""
    return audits.unknown_skus(Books(spark, root).skus)


def settlement_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Each group's reported total against its ledger lines and expense events."""
    b = Books(spark, root)
    return audits.settlement_reconciliation(b.groups, b.ledger_lines, b.expense_events)


def restated_groups(spark: SparkSession, root: str) -> DataFrame:
    """Header pulls that changed a group's total or event count."""
    b = Books(spark, root)
    return audits.restated_groups(b["event_groups"], b["settlement_events"])


def orphan_pulls(spark: SparkSession, root: str) -> DataFrame:
    """Landed event pulls whose group header never landed."""
    b = Books(spark, root)
    return audits.orphan_pulls(b["event_groups"], {t: b[t] for t in EVENT_TABLES})


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    """Landed rows that arrived more than once, per table and pull."""
    b = Books(spark, root)
    return audits.duplicate_landings(b["event_groups"], {t: b[t] for t in EVENT_TABLES})


def constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    """Warehouse rows breaking declared keys, references, not-null, length or sign rules."""
    b = Books(spark, root)
    return audits.constraint_violations(b.skus, b.costs, b.inventory, b.ledger, b.expense_events, b.inbound_items,
                                        completed=True)


# ------------------------------------------------------------------ planning

def payout_calendar(spark: SparkSession, root: str, zone: str = "UTC", period_days: int = 14,
                    transfer_days: int = 2) -> DataFrame:
    """Expected and received fund transfers per settlement group."""
    return planning.payout_calendar(Books(spark, root, zone).groups, period_days, transfer_days)


def reimbursement_claims(spark: SparkSession, root: str) -> DataFrame:
    """Lost and damaged units per account and SKU that are not reimbursed yet."""
    b = Books(spark, root)
    return planning.reimbursement_claims(b["stock_adjustments"], b["event_groups"], b["adjustment_events"])


def storage_fee_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Monthly storage fees per unit on hand, by account and SKU."""
    b = Books(spark, root)
    history = inv.inventory_change_history(b["supply_reports"])
    return planning.storage_fee_per_unit(b["event_groups"], b.expense_events, history, b.ledger_lines)


def inventory_age(spark: SparkSession, root: str) -> DataFrame:
    """Units on hand by the age of their receipts, per account and SKU."""
    b = Books(spark, root)
    return planning.inventory_age(b.inventory, b["inbound_feed"], b.inbound_shipments, b.inbound_items, b["supply_reports"])


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Changes between stock reports, explained by receipts, sales, returns and adjustments."""
    b = Books(spark, root)
    return stocktaking.stock_reconciliation(b["stock_reports"], b["inbound_feed"], b.inbound_shipments, b.ledger_lines,
                                            b["event_groups"], b["stock_adjustments"], b["settlement_events"])


def tax_cost_of_goods(spark: SparkSession, root: str) -> DataFrame:
    """Cost of goods sold per tax year and SKU, from stock reports and receipts."""
    b = Books(spark, root)
    return stocktaking.tax_cost_of_goods(b["stock_reports"], b["inbound_feed"], b.inbound_items, b.costs)


def order_to_cash(spark: SparkSession, root: str) -> DataFrame:
    """Ordered items with what was settled, refunded and paid for them, and what is still owed."""
    b = Books(spark, root)
    return ordr.order_to_cash(b["order_feed"], b["event_groups"], b["settlement_events"])


def bought_together(spark: SparkSession, root: str) -> DataFrame:
    """SKUs that customers buy in the same order, and how far above chance."""
    return sales.bought_together(Books(spark, root).ledger_lines)


# ------------------------------------------------------------------ bookkeeping

def settlement_journal(spark: SparkSession, root: str, zone: str = "UTC") -> DataFrame:
    """Balanced journal entries per settlement group, month and account."""
    b = Books(spark, root, zone)
    return bookkeeping.settlement_journal(b["event_groups"], b["settlement_events"], b["adjustment_events"],
                                          b["fee_events"], b["ads_payments"], zone)


def closed_month_changes(spark: SparkSession, root: str, zone: str = "UTC", close_days: int = 21) -> DataFrame:
    """How much late and restated settlements have changed each month since its books closed."""
    b = Books(spark, root, zone)
    return bookkeeping.closed_month_changes(b["event_groups"], b["settlement_events"], b["adjustment_events"], zone, close_days)
