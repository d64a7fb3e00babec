"""Declared schemas of the landed inputs, and typed readers for them.

Landed API pages are nested documents; their schemas are declared here and
never inferred, so a change in the feed fails the read instead of silently
changing a report.  Every reader returns a lazy DataFrame, and Catalyst prunes
the declared columns down to those a job uses (``ReadSchema`` in the plan).

Landing envelope: ``pull_id`` names one run against the API, ``page_no`` (from
1) and ``pos`` (from 0) the arrival order inside that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(13, 2)
TS = T.TimestampType()

AMOUNT = T.StructType([
    T.StructField("amount", MONEY),
    T.StructField("currency", T.StringType()),
])


def _fields(*pairs) -> T.StructType:
    return T.StructType([T.StructField(name, dtype) for name, dtype in pairs])


def _component(kind_field: str) -> T.StructType:
    return _fields((kind_field, T.StringType()), ("amount", MONEY), ("currency", T.StringType()))


EVENT_GROUPS = _fields(
    ("pull_id", T.LongType()), ("pulled_at", TS), ("source_name", T.StringType()),
    ("group_id", T.StringType()), ("processing_status", T.StringType()),
    ("fund_transfer_status", T.StringType()), ("fund_transfer_date", TS),
    ("group_start", TS), ("group_end", TS), ("trace_id", T.StringType()),
    ("account_tail", T.StringType()), ("original_total", AMOUNT), ("beginning_balance", AMOUNT),
)

SETTLEMENT_ITEM = _fields(
    ("seller_sku", T.StringType()), ("order_item_id", T.StringType()), ("quantity", T.LongType()),
    ("fees", T.ArrayType(_component("fee_type"))),
    ("charges", T.ArrayType(_component("charge_type"))),
    ("promotions", T.ArrayType(_fields(
        ("promotion_id", T.StringType()), ("promotion_type", T.StringType()),
        ("amount", MONEY), ("currency", T.StringType())))),
    ("taxes_withheld", T.ArrayType(_component("tax_type"))),
)

SETTLEMENT_EVENTS = _fields(
    ("pull_id", T.LongType()), ("group_id", T.StringType()), ("page_no", T.IntegerType()),
    ("pos", T.IntegerType()), ("event_list", T.StringType()), ("order_id", T.StringType()),
    ("seller_order_id", T.StringType()), ("posted_date", TS), ("marketplace_name", T.StringType()),
    ("items", T.ArrayType(SETTLEMENT_ITEM)),
)

ADJUSTMENT_EVENTS = _fields(
    ("pull_id", T.LongType()), ("group_id", T.StringType()), ("page_no", T.IntegerType()),
    ("pos", T.IntegerType()), ("adjustment_type", T.StringType()), ("posted_date", TS),
    ("amount", MONEY), ("currency", T.StringType()),
    ("items", T.ArrayType(_fields(
        ("seller_sku", T.StringType()), ("quantity", T.LongType()),
        ("product_description", T.StringType()), ("total_amount", MONEY),
        ("per_unit_amount", MONEY)))),
)

FEE_EVENTS = _fields(
    ("pull_id", T.LongType()), ("group_id", T.StringType()), ("page_no", T.IntegerType()),
    ("pos", T.IntegerType()), ("fee_reason", T.StringType()),
    ("fees", T.ArrayType(_component("fee_type"))),
)

ADS_PAYMENTS = _fields(
    ("pull_id", T.LongType()), ("group_id", T.StringType()), ("page_no", T.IntegerType()),
    ("pos", T.IntegerType()), ("posted_date", TS), ("transaction_type", T.StringType()),
    ("invoice_id", T.StringType()), ("base_value", MONEY), ("tax_value", MONEY),
    ("transaction_value", MONEY), ("currency", T.StringType()),
)

SUPPLY_REPORTS = _fields(
    ("pull_id", T.LongType()), ("pulled_at", TS), ("page_no", T.IntegerType()),
    ("pos", T.IntegerType()), ("source_name", T.StringType()), ("seller_sku", T.StringType()),
    ("asin", T.StringType()), ("fnsku", T.StringType()), ("condition", T.StringType()),
    ("in_stock_qty", T.LongType()), ("total_qty", T.LongType()),
    ("earliest_availability", _fields(("timepoint_type", T.StringType()), ("date_time", TS))),
)

INBOUND_FEED = _fields(
    ("pull_id", T.LongType()), ("pulled_at", TS), ("source_name", T.StringType()),
    ("shipment_id", T.StringType()), ("shipment_name", T.StringType()),
    ("shipment_status", T.StringType()), ("destination", T.StringType()),
    ("ship_from", _fields(
        ("name", T.StringType()), ("address_line", T.StringType()), ("city", T.StringType()),
        ("state", T.StringType()), ("postal_code", T.StringType()), ("country", T.StringType()))),
    ("items", T.ArrayType(_fields(
        ("seller_sku", T.StringType()), ("fulfillment_sku", T.StringType()),
        ("quantity_shipped", T.LongType()), ("quantity_in_case", T.LongType()),
        ("quantity_received", T.LongType())))),
)

ORDER_ITEM = _fields(
    ("seller_sku", T.StringType()), ("asin", T.StringType()), ("title", T.StringType()),
    ("order_item_id", T.StringType()), ("quantity_ordered", T.LongType()),
    ("quantity_shipped", T.LongType()), ("item_price", MONEY), ("item_tax", MONEY),
    ("shipping_price", MONEY), ("shipping_discount", MONEY), ("shipping_tax", MONEY),
    ("gift_wrap_price", MONEY), ("gift_wrap_tax", MONEY), ("promotion_discount", MONEY),
)

ORDER_FEED = _fields(
    ("pull_id", T.LongType()), ("pulled_at", TS), ("order_id", T.StringType()),
    ("purchase_date", TS), ("last_update_date", TS), ("order_status", T.StringType()),
    ("order_type", T.StringType()), ("fulfillment_channel", T.StringType()),
    ("marketplace_id", T.StringType()), ("ship_service_level", T.StringType()),
    ("order_total", AMOUNT), ("items", T.ArrayType(ORDER_ITEM)),
)

TEXT_LINES = _fields(("file_name", T.StringType()), ("line_no", T.LongType()), ("line", T.StringType()))

EXPENSE_ENTRIES = _fields(
    ("entry_id", T.LongType()), ("entered_at", TS), ("source_name", T.StringType()),
    ("expense_datetime", T.StringType()), ("type", T.StringType()),
    ("description", T.StringType()), ("total", MONEY), ("entered_by", T.StringType()),
)

STOCK_REPORTS = _fields(
    ("report_date", T.DateType()), ("source_name", T.StringType()), ("sku", T.StringType()),
    ("condition_name", T.StringType()), ("quantity", T.LongType()),
)

STOCK_ADJUSTMENTS = _fields(
    ("adjustment_id", T.LongType()), ("adjusted_at", TS), ("source_name", T.StringType()),
    ("seller_sku", T.StringType()), ("fnsku", T.StringType()), ("fulfillment_center", T.StringType()),
    ("reason", T.StringType()), ("quantity", T.LongType()),
)

SCHEMAS: dict[str, T.StructType] = {
    "event_groups": EVENT_GROUPS,
    "settlement_events": SETTLEMENT_EVENTS,
    "adjustment_events": ADJUSTMENT_EVENTS,
    "fee_events": FEE_EVENTS,
    "ads_payments": ADS_PAYMENTS,
    "supply_reports": SUPPLY_REPORTS,
    "inbound_feed": INBOUND_FEED,
    "order_feed": ORDER_FEED,
    "catalog_lines": TEXT_LINES,
    "cost_lines": TEXT_LINES,
    "expense_entries": EXPENSE_ENTRIES,
    "stock_reports": STOCK_REPORTS,
    "stock_adjustments": STOCK_ADJUSTMENTS,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table under ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def read_landed_stream(spark: SparkSession, path: str, name: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of landed Parquet files of one table as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


class Landed:
    """The landed tables of one input folder, read on first use."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_landed(self.spark, self.root, name)
        return self._frames[name]
