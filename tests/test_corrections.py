"""Worked cases: impossible times, files loaded out of date order, long amounts, and stock below zero."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from sellerbooks import jobs
from sellerbooks.operators import catalog, expenses
from sellerbooks.operators.settlement import settlement_expense_events
from sellerbooks.plans import export, stock
from sellerbooks.sources.landed import SCHEMAS


def test_times_must_be_real_and_exact(spark):
    texts = ["2024-01-05 10:00:59", "2024-01-05 10:00:60", "2024-01-05 10:00:00\n", "2024-02-30 10:00:00"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string")
    parsed = [r[0] for r in rows.select(expenses.parse_expense_datetime("t")).collect()]
    assert parsed == [datetime(2024, 1, 5, 10, 0, 59), None, None, None]


def test_latest_change_is_that_of_the_last_file(spark):
    lines = [
        ("a-2024-01-01.csv", 1, '"S1","V","T","one"'),
        ("b-2024-03-01.csv", 1, '"S1","V","T","two"'),
        ("c-2024-02-01.csv", 1, '"S1","V","T","three"'),
    ]
    table = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    stamp = catalog.sku_audit_stamps(table).first()
    assert (stamp.creation_date, stamp.latest_update) == (datetime(2024, 1, 1), datetime(2024, 2, 1))


def test_export_keeps_every_digit(spark):
    rows = spark.createDataFrame([(1, Decimal("-12345678.90")), (2, Decimal("123456789.12"))], "k int, v decimal(13,2)")
    lines = [r.line for r in export.export_report(rows, {"v": "usd"}, order_by=["k"]).collect()]
    assert lines[1].endswith("-$12,345,678.90") and lines[2].endswith("$123,456,789.12")


def test_any_report_can_be_exported(spark, sf001):
    for report in (jobs.vendor_list, jobs.storage_fee_by_month, jobs.sku_cost_history):
        assert jobs.export_report(spark, sf001, report=report).count() == report(spark, sf001).count() + 1


def test_stock_below_zero_is_reordered_without_sales(spark):
    orders = spark.createDataFrame([], "order_datetime timestamp_ntz, sku string, type string, quantity long")
    inventory = spark.createDataFrame([("S1", -5), ("S2", 3)], "sku string, quantity_total long")
    shipments = spark.createDataFrame([], "ext_shipment_id string, condition_name string")
    items = spark.createDataFrame([], "inbound_shipment_id string, sku string, quantity_shipped long, quantity_received long")
    packs = spark.createDataFrame([("S1", 4)], "sku string, pack_size long")
    found = stock.reorder_quantities(orders, inventory, shipments, items, packs, datetime(2024, 6, 1))
    assert [(r.sku, r.reorder_units) for r in found.collect()] == [("S1", 8)]


def test_invoices_of_a_repeated_hour_are_all_named(spark):
    def table(name, *rows):
        return spark.createDataFrame([tuple(r.get(c) for c in SCHEMAS[name].names) for r in rows], SCHEMAS[name])

    usd = (Decimal("0.00"), "USD")
    group = dict(pull_id=1, pulled_at=datetime(2024, 11, 10), group_id="G", group_start=datetime(2024, 11, 1),
                 original_total=usd, beginning_balance=usd)
    invoices = [dict(pull_id=1, group_id="G", page_no=1, pos=n, posted_date=at, invoice_id=f"I{n}",
                     transaction_value=Decimal("-5.00"))
                for n, at in enumerate([datetime(2024, 11, 3, 5, 30), datetime(2024, 11, 3, 6, 30)])]
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    found = settlement_expense_events(table("event_groups", group), table("adjustment_events"), table("fee_events"),
                                      table("ads_payments", *invoices), "America/New_York")
    assert [(r.description, str(r.total), r.expense_dt) for r in found.collect()] == [
        ("I0, I1", "-10.00", datetime(2024, 11, 3, 1, 30))]
