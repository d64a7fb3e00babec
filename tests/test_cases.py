"""Hand-computed cases: small inputs built here, including odd rows, with expected results worked out by hand."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal as Dec

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sellerbooks.operators import catalog as cat
from sellerbooks.operators import costs as cst
from sellerbooks.operators import expenses as exp
from sellerbooks.operators import inbound as inb
from sellerbooks.operators import inventory as inv
from sellerbooks.operators import settlement as stl
from sellerbooks.plans import expense_reports, profit, stock
from sellerbooks.plans.profit import SKU_ORDER_COLUMNS
from sellerbooks.sources import landed

D2 = T.DecimalType(23, 2)


def order_lines(spark, rows):
    """Report-form order lines; unlisted money columns are 0.00."""
    money = [c for c in SKU_ORDER_COLUMNS if c not in ("order_datetime", "sku", "source_order_id", "type", "quantity")]
    schema = T.StructType(
        [T.StructField("order_datetime", T.TimestampNTZType()), T.StructField("sku", T.StringType()),
         T.StructField("source_order_id", T.StringType()), T.StructField("type", T.StringType()),
         T.StructField("quantity", T.LongType())] + [T.StructField(c, D2) for c in money])
    out = []
    for r in rows:
        vals = {c: Dec("0.00") for c in money}
        vals.update({k: (Dec(v) if k in money else v) for k, v in r.items()})
        out.append(tuple(vals[f.name] for f in schema.fields))
    return spark.createDataFrame(out, schema)


def costs_df(spark, rows):
    schema = "sku string, cost decimal(13,2), start_date date, end_date date"
    return spark.createDataFrame([(s, Dec(c), a, b) for s, c, a, b in rows], schema)


@pytest.fixture()
def pl_inputs(spark):
    lines = order_lines(spark, [
        dict(source_order_id="o1", sku="A", type="Order", order_datetime=datetime(2018, 2, 10, 12), quantity=2,
             product_sales="20.00", selling_fees="-3.00", fba_fees="-2.00"),
        dict(source_order_id="o2", sku="A", type="Order", order_datetime=datetime(2018, 2, 28, 12), quantity=1,
             product_sales="10.00", selling_fees="-1.50", fba_fees="-1.00"),
        dict(source_order_id="o3", sku="A", type="Order", order_datetime=datetime(2018, 3, 1), quantity=1,
             product_sales="10.00", selling_fees="-1.50", fba_fees="-1.00"),
        dict(source_order_id="o4", sku="A", type="Order", order_datetime=datetime(2018, 3, 5, 9), quantity=3,
             product_sales="30.00", selling_fees="-4.50", fba_fees="-3.00"),
        dict(source_order_id="o4", sku="A", type="Refund", order_datetime=datetime(2018, 3, 9, 9), quantity=1,
             product_sales="-10.00", selling_fees="1.50", fba_fees="0.00"),
        dict(source_order_id="o5", sku="B", type="Order", order_datetime=datetime(2018, 3, 6, 9), quantity=1,
             product_sales="7.00", selling_fees="-1.00", fba_fees="-1.00"),
    ])
    costs = costs_df(spark, [("A", "4.00", date(1970, 1, 1), date(2018, 2, 28)),
                             ("A", "5.00", date(2018, 3, 1), None)])
    expenses = spark.createDataFrame([
        (datetime(2018, 2, 3), "Software", Dec("-1.00")), (datetime(2018, 3, 3), "Rent", Dec("-2.00")),
        (datetime(2018, 3, 4), None, Dec("-9.00")), (datetime(2018, 4, 3), "Rent", Dec("-2.00")),
    ], "expense_datetime timestamp_ntz, type string, total decimal(13,2)")
    return lines, costs, expenses


@pytest.mark.parametrize("boundary,expected", [
    ("strict", [("2018", "02", 1, 2, "20.00", "-5.00", "-8.00", "-1.00", "0.00", "6.00"),
                ("2018", "03", 1, 4, "20.00", "-6.00", "-10.00", "0.00", "-2.00", "2.00")]),
    ("inclusive", [("2018", "02", 2, 3, "30.00", "-7.50", "-12.00", "-1.00", "0.00", "9.50"),
                   ("2018", "03", 2, 5, "30.00", "-8.50", "-15.00", "0.00", "-2.00", "4.50")]),
])
def test_monthly_pl_boundaries(pl_inputs, boundary, expected):
    lines, costs, expenses = pl_inputs
    got = profit.monthly_pl(lines, costs, expenses, boundary).collect()
    as_text = [(r.year, r.month, r.order_count, r.unit_count, *[str(v) for v in list(r)[4:]]) for r in got]
    assert as_text == expected  # April (expenses only) has no row


def test_cost_gap_lines_are_the_boundary_days(pl_inputs):
    lines, costs, _ = pl_inputs
    got = {(r.source_order_id, str(r.cost)) for r in profit.cost_gap_lines(lines, costs).collect()}
    assert got == {("o2", "4.00"), ("o3", "5.00")}


def test_cost_change_inside_a_version(spark):
    stored = costs_df(spark, [("A", "4.00", date(1970, 1, 1), date(2018, 2, 28)),
                              ("A", "5.00", date(2018, 3, 1), None)])
    change = spark.createDataFrame([("A", Dec("6.00"), date(2018, 2, 15))],
                                   "sku string, cost decimal(13,2), start_date date")
    skus = spark.createDataFrame([("A",), ("B",)], "sku string")
    out, rejects = cst.apply_cost_changes(stored, change, skus, date(2018, 6, 1))
    got = sorted((r.sku, str(r.cost), r.start_date, r.end_date) for r in out.collect())
    assert got == [("A", "4.00", date(1970, 1, 1), date(2018, 2, 14)), ("A", "6.00", date(2018, 2, 15), None)]
    assert rejects.count() == 0


def test_first_cost_starts_at_epoch_and_unknown_sku_is_rejected(spark):
    stored = costs_df(spark, [])
    change = spark.createDataFrame([("B", Dec("3.00"), date(2018, 5, 1)), ("Z", Dec("1.00"), None)],
                                   "sku string, cost decimal(13,2), start_date date")
    skus = spark.createDataFrame([("B",)], "sku string")
    out, rejects = cst.apply_cost_changes(stored, change, skus, date(2018, 6, 1))
    assert [(r.sku, r.start_date, r.end_date) for r in out.collect()] == [("B", date(1970, 1, 1), None)]
    assert [r.sku for r in rejects.collect()] == ["Z"]


def test_cost_files_replayed_in_file_order(spark):
    lines = spark.createDataFrame([
        ("costs_2018-01-01.csv", 1, "sku,cost\r"),
        ("costs_2018-01-01.csv", 2, "A,4.00\r"),
        ("costs_2018-01-01.csv", 3, "Z,9.00"),            # not in the catalog
        ("costs_2018-03-01.csv", 1, "A,5.00,"),           # empty third field: the file's date
        ("costs_2018-03-01.csv", 2, "A,$5.50"),           # not a decimal amount
        ("costs_2018-04-01.csv", 1, "A,6.00,2018-02-15"),
        ("costs_2018-04-01.csv", 2, "A,7.00,2018/02/20"),  # wrong date format
        ("costs_2018-04-01.csv", 3, ""),
    ], "file_name string, line_no long, line string")
    catalog = spark.createDataFrame([("A",)], "sku string")
    got = sorted((r.sku, str(r.cost), r.start_date, r.end_date)
                 for r in cst.sku_cost_versions(lines, catalog).collect())
    assert got == [("A", "4.00", date(1970, 1, 1), date(2018, 2, 14)), ("A", "6.00", date(2018, 2, 15), None)]
    _, rejects = cst.cost_changes(lines, catalog)
    assert sorted((r.file_name, r.line_no) for r in rejects.collect()) == [
        ("costs_2018-01-01.csv", 3), ("costs_2018-03-01.csv", 2), ("costs_2018-04-01.csv", 2),
        ("costs_2018-04-01.csv", 3)]


def _component(kind, t, amount, ccy="USD"):
    return Row(**{kind: t, "amount": Dec(amount), "currency": ccy})


def settlement_event(pull_id, group_id, page_no, pos, event_list, order_id, posted, sku, fees=(), charges=(),
                     promotions=(), taxes=(), quantity=1):
    item = Row(seller_sku=sku, order_item_id="i-" + order_id, quantity=quantity,
               fees=[_component("fee_type", *f) for f in fees],
               charges=[_component("charge_type", *c) for c in charges],
               promotions=[Row(promotion_id="p", promotion_type="Deal", amount=Dec(p[0]), currency=p[1])
                           for p in promotions],
               taxes_withheld=[_component("tax_type", *t) for t in taxes])
    return (pull_id, group_id, page_no, pos, event_list, order_id, order_id, posted, "shop.example", [item])


def header(pull_id, group_id, pulled_at, ccy="USD", total="0.00"):
    money = Row(amount=Dec(total), currency=ccy)
    return (pull_id, pulled_at, "acct.example", group_id, "Open", None, None, datetime(2018, 2, 1), None,
            None, None, money, Row(amount=Dec("0.00"), currency=ccy))


def frames(spark, headers, events, adjustments=()):
    return (spark.createDataFrame(headers, landed.EVENT_GROUPS),
            spark.createDataFrame(events, landed.SETTLEMENT_EVENTS),
            spark.createDataFrame(list(adjustments), landed.ADJUSTMENT_EVENTS))


def test_return_shipping_and_chargeback_fees_by_event_kind(spark):
    t = datetime(2018, 2, 10, 12)
    g, e, a = frames(spark, [header(1, "G", datetime(2018, 2, 20))], [
        settlement_event(1, "G", 1, 0, "ShipmentEventList", "o1", t, "A",
                         fees=[("ShippingChargeback", "-1.00")], charges=[("ReturnShipping", "2.00")]),
        settlement_event(1, "G", 1, 1, "RefundEventList", "o2", t, "A",
                         fees=[("ShippingChargeback", "-1.00")], charges=[("ReturnShipping", "2.00")]),
    ])
    rows = {r.event_type: r for r in stl.ledger_lines(g, e, a).collect()}
    assert (rows["Order"].other_fees, rows["Order"].product_charges) == (Dec("-1.00"), Dec("2.00"))
    assert (rows["Refund"].fba_fees, rows["Refund"].shipping_charges) == (Dec("-1.00"), Dec("2.00"))
    assert all(r.total == Dec("1.00") for r in rows.values())


def test_refund_and_earlier_chargeback_compact_into_one_refund_line(spark):
    g, e, a = frames(spark, [header(1, "G", datetime(2018, 2, 20))], [
        settlement_event(1, "G", 1, 0, "ChargebackEventList", "o1", datetime(2018, 2, 5), "A",
                         charges=[("Principal", "-5.00")]),
        settlement_event(1, "G", 2, 0, "RefundEventList", "o1", datetime(2018, 2, 9), "A",
                         charges=[("Principal", "-10.00")]),
        # a copy of a landed row counts once
        settlement_event(1, "G", 2, 0, "RefundEventList", "o1", datetime(2018, 2, 9), "A",
                         charges=[("Principal", "-10.00")]),
    ])
    rows = stl.settlement_ledger(g, e, a).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.event_type, r.total, r.quantity, r.posted_dt) == ("Refund", Dec("-15.00"), 2, datetime(2018, 2, 9))


def test_only_the_newest_header_pull_is_loaded(spark):
    g, e, a = frames(spark, [header(1, "G", datetime(2018, 2, 20)), header(2, "G", datetime(2018, 2, 27))], [
        settlement_event(1, "G", 1, 0, "ShipmentEventList", "o1", datetime(2018, 2, 5), "A",
                         charges=[("Principal", "5.00")]),
        settlement_event(2, "G", 1, 0, "ShipmentEventList", "o1", datetime(2018, 2, 5), "A",
                         charges=[("Principal", "6.00")]),
        settlement_event(3, "G", 1, 0, "ShipmentEventList", "o9", datetime(2018, 2, 5), "A",
                         charges=[("Principal", "7.00")]),  # a pull whose header never landed
        settlement_event(2, "G", 1, 1, "ShipmentEventList", "o2", datetime(2018, 2, 6), None,
                         charges=[("Principal", "1.00")]),  # no SKU: quarantined
    ])
    rows = stl.settlement_ledger(g, e, a).collect()
    assert [(r.source_order_id, r.product_charges) for r in rows] == [("o1", Dec("6.00"))]
    assert stl.quarantined_lines(g, e, a).count() == 1


def test_foreign_currency_holds_back_the_group(spark):
    g, e, a = frames(spark, [header(1, "G", datetime(2018, 2, 20)), header(2, "H", datetime(2018, 2, 20))], [
        settlement_event(1, "G", 1, 0, "ShipmentEventList", "o1", datetime(2018, 2, 5), "A",
                         fees=[("FBAPerUnitFulfillmentFee", "-1.00", "CAD")], charges=[("Principal", "5.00")]),
        settlement_event(2, "H", 1, 0, "ShipmentEventList", "o2", datetime(2018, 2, 5), "A",
                         charges=[("Principal", "5.00")]),
    ])
    bad = [(r.group_id, r.group_currency, r.bad_currency, r.component_count)
           for r in stl.currency_violations(g, e).collect()]
    assert bad == [("G", "USD", "CAD", 1)]
    assert [r.group_id for r in stl.settlement_ledger(g, e, a).collect()] == ["H"]


def test_advertising_invoices_share_one_expense_event(spark):
    g = spark.createDataFrame([header(1, "G", datetime(2018, 2, 20))], landed.EVENT_GROUPS)
    t = datetime(2018, 2, 7, 10)
    ads = spark.createDataFrame([
        (1, "G", 1, 0, t, "Charge", "i2", Dec("-3.00"), Dec("0.00"), Dec("-3.00"), "USD"),
        (1, "G", 1, 1, t, "Charge", "i1", Dec("-2.00"), Dec("0.00"), Dec("-2.00"), "USD"),
    ], landed.ADS_PAYMENTS)
    empty_adj = spark.createDataFrame([], landed.ADJUSTMENT_EVENTS)
    empty_fees = spark.createDataFrame([], landed.FEE_EVENTS)
    rows = stl.settlement_expense_events(g, empty_adj, empty_fees, ads).collect()
    assert [(r.type, r.total, r.description) for r in rows] == [("Advertising", Dec("-5.00"), "i1, i2")]


def test_local_time_moves_the_day(spark):
    from sellerbooks.functions.timecols import local_time
    df = spark.createDataFrame([(datetime(2018, 3, 1, 3, 0),)], "t timestamp")
    assert df.select(local_time("t", "America/Chicago").alias("x")).first().x == datetime(2018, 2, 28, 21, 0)


def test_expense_rules(spark):
    entries = spark.createDataFrame([
        (1, datetime(2018, 1, 1), "acct", "2018-01-31 00:00:00", "Salary", "pay", Dec("-4000.00"), "u"),
        (2, datetime(2018, 1, 2), "acct", "2018-01-31 00:00:00", "salary ", "pay2", Dec("-4000.01"), "u"),
        (3, datetime(2018, 1, 3), "acct", "2018-01-31 00:00:00", "Salary", "pay", Dec("-10.00"), "u"),
        (4, datetime(2018, 1, 4), "acct", "2018-02-30 10:00:00", "Rent", "bad date", Dec("-1.00"), "u"),
        (5, datetime(2018, 1, 5), "acct", "2018-02-01 10:00", "Rent", "short", Dec("-1.00"), "u"),
        (6, datetime(2018, 1, 6), None, "2018-02-01 10:00:00", "Rent", "no account", Dec("-1.00"), "u"),
        (7, datetime(2018, 1, 7), "acct", "2018-02-01 10:00:00", None, None, Dec("-1.00"), "u"),
        (8, datetime(2018, 1, 8), "acct", "2018-02-01 10:00:00", None, None, Dec("-2.00"), "u"),
    ], landed.EXPENSE_ENTRIES)
    got = sorted((r.entry_id, str(r.total)) for r in exp.expense_load(entries).collect())
    assert got == [(1, "-4000.00"), (7, "-1.00")]
    reasons = {r.entry_id for r in exp.expense_rejects(entries).collect()}
    assert reasons == {2, 4, 5, 6}


def test_tax_expenses_drop_zero_subtotals_before_adding(spark):
    expenses = spark.createDataFrame([
        (datetime(2018, 5, 1), "Fee", Dec("5.00")), (datetime(2018, 5, 2), "Fee", Dec("-5.00")),
        (datetime(2018, 6, 1), "Fee", Dec("5.00")),
    ], "expense_datetime timestamp_ntz, type string, total decimal(13,2)")
    events = spark.createDataFrame([(datetime(2018, 6, 3), "Fee", Dec("-5.00"))],
                                   "expense_dt timestamp_ntz, type string, total decimal(23,2)")
    got = [(r.month, str(r.amount), r.expense_type) for r in expense_reports.tax_expenses(expenses, events, 2018).collect()]
    assert got == [(6, "0.00", "Fee")]


def supply_row(pull_id, pulled_at, page_no, pos, sku, instock, total, account="acct"):
    return (pull_id, pulled_at, page_no, pos, account, sku, "ASIN" + sku, None, "New", instock, total,
            Row(timepoint_type="Immediately", date_time=None))


def test_new_sku_without_stock_is_not_stored(spark):
    supply = spark.createDataFrame([
        supply_row(1, datetime(2018, 1, 1), 1, 0, "NEW", 0, 0),
        supply_row(1, datetime(2018, 1, 1), 1, 1, "A", 3, 3),
        supply_row(2, datetime(2018, 1, 2), 1, 0, "A", 0, 0),       # a known key is updated to zero
        supply_row(2, datetime(2018, 1, 2), 1, 1, "B", None, 4),    # null quantity: rejected
    ], landed.SUPPLY_REPORTS)
    stock_rows = {r.sku: (r.quantity_instock, r.quantity_total) for r in inv.inventory_load(supply).collect()}
    assert stock_rows == {"A": (0, 0)}
    assert [r.sku for r in inv.active_listings(supply).collect()] == ["A"]
    catalog = spark.createDataFrame([], "sku string, vendor_name string, title string, description string")
    placeholders = cat.ensure_skus(catalog, supply.select(F.col("seller_sku").alias("sku")))
    assert sorted(r.sku for r in placeholders.collect()) == ["A", "B", "NEW"]


def test_inbound_item_changes_only_with_received_quantity(spark):
    def row(pull_id, day, status, shipped, received):
        item = Row(seller_sku="A", fulfillment_sku="F", quantity_shipped=shipped, quantity_in_case=1,
                   quantity_received=received)
        addr = Row(name="n", address_line="a", city="c", state="s", postal_code="p", country="US")
        return (pull_id, datetime(2018, 1, day), "acct", "S1", "ship", status, "DC1", addr, [item])
    feed = spark.createDataFrame([row(1, 1, "WORKING", 10, 0), row(2, 2, "SHIPPED", 12, 0),
                                  row(3, 3, "RECEIVING", 12, 5)], landed.INBOUND_FEED)
    first_two = feed.filter(F.col("pull_id") <= 2)
    assert [(r.quantity_shipped, r.quantity_received) for r in inb.inbound_items(first_two).collect()] == [(10, 0)]
    assert [(r.quantity_shipped, r.quantity_received) for r in inb.inbound_items(feed).collect()] == [(12, 5)]
    assert [r.condition_name for r in inb.inbound_shipments(feed).collect()] == ["RECEIVING"]


def test_velocity_zero_gives_no_weeks_of_cover(spark):
    lines = order_lines(spark, [
        dict(source_order_id="o1", sku="A", type="Order", order_datetime=datetime(2018, 5, 1), quantity=1,
             product_sales="10.00"),
        dict(source_order_id="o1", sku="A", type="Refund", order_datetime=datetime(2018, 5, 3), quantity=1,
             product_sales="-10.00"),
    ])
    costs = costs_df(spark, [("A", "4.00", date(1970, 1, 1), None)])
    listings = spark.createDataFrame([("A", "x", "acct", True)], "sku string, sku_source_id string, "
                                     "source_name string, active boolean")
    snapshots = spark.createDataFrame([("A", date(2018, 5, 1), "acct", "New", 7)],
                                      "sku string, report_date date, source_name string, condition_name string, "
                                      "quantity long")
    r = stock.sku_performance(lines, costs, listings, snapshots, datetime(2018, 6, 1)).first()
    assert (r.unit_count, r.weekly_velocity, r.woc, r.quantity) == (0, 0.0, None, 7)


def test_latest_inventory_uses_the_global_latest_date(spark):
    snapshots = spark.createDataFrame([
        (date(2018, 4, 1), "acct", "OLD", "New", 5), (date(2018, 5, 1), "acct", "A", "New", 3),
        (date(2018, 5, 1), "acct", "A", "Used", None),
    ], landed.STOCK_REPORTS)
    got = sorted((r.sku, r.condition_name, r.quantity) for r in inv.latest_inventory(snapshots).collect())
    assert got == [("A", "New", 3), ("A", "Used", None)]


def test_catalog_lines_with_inch_marks_and_empty_fields(spark):
    # Lines are made up for the test.
    lines = spark.createDataFrame([
        ("c_2018-01-01.csv", 1, '"SKU","Vendor","Title","Description"'),
        ("c_2018-01-01.csv", 2, '"A1","Acme","Frame 6" wide","Steel","V1","10"\r'),
        ("c_2018-01-01.csv", 3, '"A2","Acme",,"Oak",,'),
        ("c_2018-01-01.csv", 4, '"A3","Acme","Three fields"'),
        ("c_2018-01-01.csv", 5, ''),
        ("c_2018-02-01.csv", 1, '"A1","Bolt","  Frame 6" wide ","Steel"'),
    ], "file_name string, line_no long, line string")
    rows = {r.sku: (r.vendor_name, r.title, r.description) for r in cat.sku_catalog(lines).collect()}
    assert rows == {"A1": ("Bolt", '  Frame 6" wide ', "Steel"), "A2": ("Acme", "", "Oak")}
    assert sorted(r.line_no for r in cat.catalog_rejects(lines).collect()) == [4, 5]
    assert [(r.sku, r.vendor_sku, r.pack_size) for r in cat.case_packs(lines).collect()] == [("A1", "V1", 10)]
    stamps = {r.sku: (r.creation_date, r.latest_update) for r in cat.sku_audit_stamps(lines).collect()}
    assert stamps["A1"] == (datetime(2018, 1, 1), datetime(2018, 2, 1))
    assert stamps["A2"] == (datetime(2018, 1, 1), datetime(2018, 1, 1))
    with pytest.raises(ValueError):
        cat.sku_catalog(lines, fail_on_reject=True)


def test_settlement_window_durations_ids_and_future_start(spark):
    def hdr(pid, gid, start):
        row = list(header(pid, gid, datetime(2018, 3, 1)))
        row[7] = start
        return tuple(row)
    g = spark.createDataFrame([hdr(1, "G1", datetime(2018, 2, 28, 12)), hdr(2, "G2", datetime(2018, 2, 20)),
                               hdr(3, "G3", datetime(2018, 1, 31)), hdr(4, "G2", datetime(2018, 2, 20))],
                              landed.EVENT_GROUPS)
    now = datetime(2018, 3, 1)

    def ids(df):
        return sorted(r.group_id for r in df.collect())
    assert ids(stl.settlement_window(g, now)) == ["G1"]
    assert ids(stl.settlement_window(g, now, duration="WEEK")) == ["G1"]
    assert ids(stl.settlement_window(g, now, duration="MONTH")) == ["G1", "G2"]
    assert [r.pull_id for r in stl.settlement_window(g, now, duration="MONTH", reload_ids=["G2"]).collect()] == [4]
    with pytest.raises(ValueError):
        stl.settlement_window(g, now, start=datetime(2018, 3, 2))
