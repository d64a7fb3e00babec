"""Stock reports on small inputs, with results worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as Dec

import pytest
from pyspark.sql import functions as F

from sellerbooks.plans.stocktaking import stock_reconciliation, tax_cost_of_goods

ACCOUNT = "one.shop.example"
REPORTS = "report_date date, source_name string, sku string, condition_name string, quantity long"
FEED = ("shipment_id string, pulled_at timestamp, pull_id long, shipment_status string, items array<struct<"
        "seller_sku:string,quantity_shipped:long,quantity_in_case:long,quantity_received:long>>")


def at(table, column):
    """A text column read as time in UTC."""
    return table.withColumn(column, F.to_timestamp(F.concat(F.col(column), F.lit("+00:00"))))


@pytest.fixture()
def feed(spark):
    rows = [("S", "2024-01-05 10:00:00", 1, "RECEIVING", [("A", 10, 1, 4)]),
            ("S", "2024-01-31 23:59:59", 2, "RECEIVING", [("A", 10, 1, 7)]),
            ("S", "2024-02-01 00:00:00", 3, "CLOSED", [("A", 10, 1, 10)])]
    return at(spark.createDataFrame(rows, FEED.replace("timestamp", "string")), "pulled_at")


def test_movements_between_counts_explain_the_change(spark, feed):
    reports = spark.createDataFrame([
        (date(2024, 1, 1), ACCOUNT, "A", "New", 20), (date(2024, 1, 1), ACCOUNT, "A", "New", 20),  # landed twice
        (date(2024, 2, 1), ACCOUNT, "A", "New", 17), (date(2024, 2, 1), ACCOUNT, "A", "Used", 1),
        (date(2024, 3, 1), ACCOUNT, "A", "New", None), (date(2024, 3, 1), ACCOUNT, "B", "New", 5)], REPORTS)
    shipments = spark.createDataFrame([("S", ACCOUNT)], "ext_shipment_id string, source_name string")
    lines = at(spark.createDataFrame([
        ("g", "ShipmentEventList", "Order", "2024-01-10 00:00:00", "o1", "A", 6, Dec("-3.00")),
        ("g", "ShipmentEventList", "Order", "2024-01-10 00:00:00", "o2", "A", 50, Dec("0.00")),  # sent by the seller
        ("g", "RefundEventList", "Refund", "2024-02-10 00:00:00", "o1", "A", 2, Dec("0.00")),
        ("g", "RefundEventList", "Refund", "2024-02-10 00:00:00", "o2", "A", 9, Dec("0.00")),
        ("g", "ShipmentEventList", "Order", None, "o3", "A", 70, Dec("-3.00"))],
        "group_id string, list_kind string, event_type string, posted_date string, source_order_id string, sku string, "
        "quantity long, fba_fees decimal(23,2)"), "posted_date")
    groups = at(spark.createDataFrame([("g", 1, "2024-03-01 00:00:00", ACCOUNT)],
                                      "group_id string, pull_id long, pulled_at string, source_name string"), "pulled_at")
    groups = groups.select("*", F.struct(F.lit("USD").alias("currency")).alias("original_total"),
                           F.col("pulled_at").alias("group_start"), F.lit("Closed").alias("processing_status"))
    adjusted = at(spark.createDataFrame([
        (1, "2024-01-20 00:00:00", ACCOUNT, "A", -1), (1, "2024-01-20 00:00:00", ACCOUNT, "A", -1),
        (2, "2024-02-20 00:00:00", ACCOUNT, "A", None)],
        "adjustment_id long, adjusted_at string, source_name string, seller_sku string, quantity long"), "adjusted_at")
    got = stock_reconciliation(reports, feed, shipments, lines, groups, adjusted).orderBy("from_date").collect()
    assert [tuple(r)[1:] for r in got] == [
        ("A", date(2024, 1, 1), date(2024, 2, 1), 20, 7, 6, 0, -1, 18, -2),
        ("A", date(2024, 2, 1), date(2024, 3, 1), 18, 3, 0, 2, 0, 0, -23)]


def test_cost_of_goods_values_stock_at_new_year_and_purchases_on_receipt(spark, feed):
    reports = spark.createDataFrame([
        (date(2023, 12, 1), ACCOUNT, "A", "New", 5), (date(2024, 6, 1), ACCOUNT, "A", "New", 3),
        (date(2024, 6, 1), "two.shop.example", "A", "New", 1), (date(2024, 6, 1), ACCOUNT, "no cost", "New", 2),
        (date(2024, 3, 1), ACCOUNT, "gone", "New", 8)], REPORTS)
    items = spark.createDataFrame([("S", "A", 10), ("S", "unseen", None)],
                                  "inbound_shipment_id string, sku string, quantity_received long")
    costs = spark.createDataFrame([
        ("A", Dec("2.00"), date(1970, 1, 1), date(2024, 1, 1)), ("A", Dec("3.00"), date(2024, 1, 2), None)],
        "sku string, cost decimal(13,2), start_date date, end_date date")
    got = tax_cost_of_goods(reports, feed, items, costs).orderBy("tax_year", "sku").collect()
    assert [tuple(r) for r in got] == [
        (2023, "A", 0, 0, 5, Dec("0.00"), Dec("0.00"), Dec("10.00"), Dec("-10.00")),
        (2024, "A", 5, 10, 4, Dec("10.00"), Dec("30.00"), Dec("12.00"), Dec("28.00")),
        (2024, "no cost", 0, 0, 2, None, None, None, None)]
