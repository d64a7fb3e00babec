"""The warehouse: writing the derived tables as Parquet and reading them back.

:func:`publish` writes every derived table of one load under a new folder
(it never overwrites or deletes); the ledger is partitioned by month and the
stock reports by report date, so month and date filters prune folders.  Rows that
a load rejects are written beside them, with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellerbooks.functions.money import BUCKETS

LINE_MONEY = ", ".join(f"{name} decimal(23,2)" for name in [*BUCKETS, "total"])
REJECTED_LINE = "file_name string, line_no long, line string, reason string"

#: Declared columns of each table, partition columns last.
TABLES = {
    "financial_shipment_events":
        "group_id string, event_type string, posted_dt timestamp_ntz, source_order_id string, marketplace string, "
        f"sku string, quantity long, currency_code string, {LINE_MONEY}, month string",
    "order_sources": "source_name string",
    "vendors": "vendor_name string, description string",
    "skus": "sku string, vendor_name string, title string, description string",
    "sku_case_packs": "sku string, vendor_sku string, pack_size long",
    "sku_costs": "sku string, cost decimal(13,2), start_date date, end_date date",
    "realtime_inventory":
        "sku string, source_name string, quantity_instock long, quantity_total long, instock_date date",
    "active_sources": "sku string, sku_source_id string, source_name string, active boolean",
    "expenses":
        "entry_id long, source_name string, expense_datetime timestamp_ntz, type string, description string, "
        "total decimal(13,2)",
    "financial_event_groups":
        "ext_financial_event_group_id string, source_name string, fund_transfer_dt timestamp_ntz, "
        "transfer_status string, processing_status string, event_start_dt timestamp_ntz, event_end_dt timestamp_ntz, "
        "trace_id string, account_tail string, beginning_balance decimal(13,2), total decimal(13,2), "
        "currency_code string, current_pull_id long",
    "financial_expense_events":
        "feg_id string, expense_dt timestamp_ntz, type string, description string, total decimal(23,2), "
        "currency_code string",
    "inbound_shipments":
        "ext_shipment_id string, source_name string, condition_name string, ext_shipment_name string, destination string",
    "inbound_shipment_items":
        "inbound_shipment_id string, sku string, quantity_shipped long, quantity_in_case long, quantity_received long",
    "sku_orders":
        "order_datetime timestamp_ntz, sku string, source_order_id string, type string, quantity long, "
        "product_sales decimal(23,2), shipping_credits decimal(23,2), gift_wrap_credits decimal(23,2), "
        "promotional_rebates decimal(23,2), sales_tax_collected decimal(25,2), marketplace_facilitator_tax decimal(23,2), "
        "transaction_fees decimal(23,2), other decimal(23,2), selling_fees decimal(23,2), fba_fees decimal(23,2), "
        "total decimal(23,2)",
    "onhand_inventory_reports":
        "source_name string, sku string, condition_name string, quantity long, report_date date",
    "rejected_catalog_lines": REJECTED_LINE,
    "rejected_cost_lines": REJECTED_LINE,
    "rejected_expenses":
        "entry_id long, entered_at timestamp, source_name string, expense_datetime string, type string, "
        "description string, total decimal(13,2), reason string",
}
PARTITIONS = {"financial_shipment_events": ["month"], "onhand_inventory_reports": ["report_date"]}
UPLOAD_REJECTS = ["rejected_catalog_lines", "rejected_cost_lines", "rejected_expenses"]


class RejectedLines(ValueError):
    """Uploaded files or entries hold lines that the load rejects."""


def order_sources(books) -> DataFrame:
    """Seed of the sales-channel table: every seller account named by the landed tables."""
    names = (books["event_groups"].select("source_name")
             .unionByName(books["supply_reports"].select("source_name"))
             .unionByName(books["inbound_feed"].select("source_name"))
             .unionByName(books.expenses.select("source_name")))
    return names.filter(F.col("source_name").isNotNull()).distinct()


def derived_table(books, name: str) -> DataFrame:
    """One warehouse table, or the rejects of an upload, from the landed inputs."""
    from sellerbooks.operators import catalog as cat
    from sellerbooks.operators import costs as cst
    from sellerbooks.operators import expenses as exp
    from sellerbooks.operators import inventory as inv

    return {
        "financial_shipment_events": lambda: books.ledger.withColumn("month", F.date_format("posted_dt", "yyyy-MM")),
        "order_sources": lambda: order_sources(books),
        "vendors": lambda: cat.vendor_list(books.skus),
        "skus": lambda: books.skus,
        "sku_case_packs": lambda: cat.case_packs(books["catalog_lines"]),
        "sku_costs": lambda: books.costs,
        "realtime_inventory": lambda: books.inventory,
        "active_sources": lambda: inv.active_listings(books["supply_reports"], books.zone),
        "expenses": lambda: books.expenses,
        "financial_event_groups": lambda: books.groups,
        "financial_expense_events": lambda: books.expense_events,
        "inbound_shipments": lambda: books.inbound_shipments,
        "inbound_shipment_items": lambda: books.inbound_items,
        "sku_orders": lambda: books.sku_orders,
        "onhand_inventory_reports": lambda: books["stock_reports"],
        "rejected_catalog_lines": lambda: cat.catalog_rejects(books["catalog_lines"]),
        "rejected_cost_lines": lambda: cst.cost_changes(books["cost_lines"], books.catalog)[1],
        "rejected_expenses": lambda: exp.expense_rejects(books["expense_entries"]),
    }[name]()


def publish(books, target: str, allow_rejects: bool = False) -> list[str]:
    """Write all warehouse tables under ``target`` (a new folder); returns the table names.

    Rejected lines of catalog, cost and expense uploads are written first.  If there are any, nothing else
    is, unless ``allow_rejects`` says to go on without them.  The tables built on the ledger read the
    written one.
    """
    spark = books.spark

    def write(name: str) -> None:
        columns = spark.createDataFrame([], TABLES[name]).columns
        writer = derived_table(books, name).select(*columns).write.mode("errorifexists")
        writer.partitionBy(*PARTITIONS.get(name, [])).parquet(f"{target.rstrip('/')}/{name}")

    for name in UPLOAD_REJECTS:
        write(name)
    found = [name for name in UPLOAD_REJECTS if not read_table(spark, target, name).isEmpty()]
    if found and not allow_rejects:
        raise RejectedLines(f"see {', '.join(found)} in {target}")
    for name in TABLES:
        if name not in UPLOAD_REJECTS:
            write(name)
        if name == "financial_shipment_events":
            books.ledger = read_table(spark, target, name).drop("month")
    return list(TABLES)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One published warehouse table, with its declared columns."""
    return spark.read.schema(TABLES[name]).parquet(f"{root.rstrip('/')}/{name}")
