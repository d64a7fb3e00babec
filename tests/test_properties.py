"""Laws and brute-force replays: the closed forms used by the loads equal a row-by-row replay."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal as Dec

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from sellerbooks import jobs
from sellerbooks.functions.money import BUCKETS
from sellerbooks.operators import costs as cst
from sellerbooks.operators import inbound as inb
from sellerbooks.operators import inventory as inv
from sellerbooks.sources import landed


def replay_costs(changes):
    """Apply cost changes one by one, exactly as stated: delete, close, add."""
    versions: dict[str, list[list]] = {}
    for sku, cost, d in changes:
        vs = versions.setdefault(sku, [])
        if any(v[2] is None for v in vs):
            vs[:] = [v for v in vs if v[1] < d]
            for v in vs:
                if v[2] is None or v[2] >= d:
                    v[2] = d - timedelta(days=1)
            vs.append([cost, d, None])
        else:
            vs.append([cost, date(1970, 1, 1), None])
    return sorted((s, c, a, b) for s, vs in versions.items() for c, a, b in vs)


def test_cost_versions_equal_a_replay_and_never_overlap(spark):
    rng = random.Random(7)
    rows, changes = [], []
    for f in range(6):
        name = f"costs_2018-0{f + 1}-01.csv"
        for sku in ("A", "B", "C"):
            if rng.random() < 0.8:
                d = date(2018, 1, 1) + timedelta(days=rng.randint(0, 200))
                cost = Dec(rng.randint(100, 999)) / 100
                rows.append((name, len(rows) + 1, f"{sku},{cost},{d.isoformat()}"))
                changes.append((sku, cost, d))
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    catalog = spark.createDataFrame([("A",), ("B",), ("C",)], "sku string")
    got = sorted((r.sku, r.cost, r.start_date, r.end_date) for r in cst.sku_cost_versions(lines, catalog).collect())
    assert got == replay_costs(changes)
    for sku in ("A", "B", "C"):
        spans = sorted((a, b or date.max) for s, _, a, b in got if s == sku)
        assert all(prev[1] < nxt[0] for prev, nxt in zip(spans, spans[1:]))


def replay_inventory(rows):
    """Apply supply pulls in pull order to an empty table, row by row."""
    table = {}
    pulls = sorted({(r[1], r[0]) for r in rows})
    for at, pid in pulls:
        winners = {}
        for r in sorted((r for r in rows if r[0] == pid), key=lambda r: (r[2], r[3])):
            winners[(r[4], r[5])] = r
        for key, r in winners.items():
            if r[9] is None or r[10] is None:
                continue
            if key in table or (r[9] != 0 or r[10] != 0):
                table[key] = (r[9], r[10])
    return sorted((k[0], k[1], v[0], v[1]) for k, v in table.items())


def test_inventory_load_equals_a_replay(spark):
    rng = random.Random(11)
    rows = []
    for pid in range(1, 30):
        at = datetime(2018, 1, 1) + timedelta(hours=rng.randint(0, 500))
        for pos in range(rng.randint(1, 6)):
            q = rng.choice([0, 0, 1, 3, 8, None])
            rows.append((pid, at, 1, pos, rng.choice(["a1", "a2"]), rng.choice(["A", "B", "C", "D"]), "x", None,
                         "New", q, rng.choice([q, 0, 5]), Row(timepoint_type="Immediately", date_time=None)))
    supply = spark.createDataFrame(rows, landed.SUPPLY_REPORTS)
    got = sorted((r.source_name, r.sku, r.quantity_instock, r.quantity_total)
                 for r in inv.inventory_load(supply).collect())
    assert got == replay_inventory(rows)
    # Applying the same pulls twice changes nothing.
    twice = supply.unionByName(supply)
    assert sorted(tuple(r) for r in inv.inventory_load(twice).collect()) == \
        sorted(tuple(r) for r in inv.inventory_load(supply).collect())


def test_inbound_items_equal_a_replay(spark):
    rng = random.Random(5)
    feed, stored = [], {}
    addr = Row(name="n", address_line="a", city="c", state="s", postal_code="p", country="US")
    for pid in range(1, 25):
        ship = rng.choice(["S1", "S2", "S3"])
        items = [Row(seller_sku=s, fulfillment_sku="F", quantity_shipped=rng.randint(1, 9), quantity_in_case=1,
                     quantity_received=rng.choice([None, 0, 2, 2, 5])) for s in rng.sample(["A", "B", "C"], 2)]
        feed.append((pid, datetime(2018, 1, 1) + timedelta(hours=pid), "acct", ship, "n", "WORKING", "DC",
                     addr, items))
        for it in items:
            key = (ship, it.seller_sku)
            if key not in stored or stored[key][2] != it.quantity_received:
                stored[key] = (it.quantity_shipped, it.quantity_in_case, it.quantity_received)
    df = spark.createDataFrame(feed, landed.INBOUND_FEED)
    got = sorted((r.inbound_shipment_id, r.sku, r.quantity_shipped, r.quantity_in_case, r.quantity_received)
                 for r in inb.inbound_items(df).collect())
    assert got == sorted((k[0], k[1], *v) for k, v in stored.items())


def test_ledger_buckets_sum_to_total(spark, sf001):
    ledger = jobs.settlement_ledger(spark, sf001)
    total = sum((F.col(b) for b in BUCKETS[1:]), F.col(BUCKETS[0]))
    assert ledger.filter(total != F.col("total")).count() == 0


def test_strict_cost_join_partitions_the_facts(spark, sf001):
    from sellerbooks.operators.costs import join_effective_cost
    from sellerbooks.plans.books import Books
    b = Books(spark, sf001)
    facts = b.sku_orders.filter(F.col("order_datetime").isNotNull())
    inner = join_effective_cost(facts, b.costs, how="inner").count()
    anti = join_effective_cost(facts, b.costs, how="left_anti").count()
    assert inner + anti == facts.count()


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_results_do_not_depend_on_partitioning(spark, sf001, partitions):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    baseline = sorted(tuple(r) for r in jobs.monthly_pl(spark, sf001).collect())
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        assert sorted(tuple(r) for r in jobs.monthly_pl(spark, sf001).collect()) == baseline
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("job", ["monthly_pl", "order_pull", "rolling_sales", "settlement_groups_current"])
def test_results_do_not_depend_on_the_session_time_zone(spark, sf001, job):
    baseline = sorted(tuple(r) for r in getattr(jobs, job)(spark, sf001).collect())
    spark.conf.set("spark.sql.session.timeZone", "America/Chicago")
    try:
        moved = sorted(tuple(r) for r in getattr(jobs, job)(spark, sf001).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert moved == baseline


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_sketched_order_counts_are_close_to_exact(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    approx = {(r.month, r.marketplace): r.approx_orders for r in jobs.approx_distinct_orders_by_month(spark, root).collect()}
    ledger = jobs.settlement_ledger(spark, root).filter((F.col("event_type") == "Order") & F.col("posted_dt").isNotNull())
    exact = {(r.month, r.marketplace): r.n for r in ledger.groupBy(
        F.date_format("posted_dt", "yyyy-MM").alias("month"), "marketplace").agg(
        F.count_distinct("source_order_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for key, n in exact.items():
        if n < 100:
            assert approx[key] == n, key
        else:
            assert abs(approx[key] - n) <= 0.05 * n, key


def test_order_value_quantiles_are_within_one_percent_in_rank(spark, sf001):
    import math
    states = jobs.order_states(spark, sf001).filter((F.col("order_status") == "Shipped") & F.col("order_total").isNotNull())
    values = {}
    for r in states.select(F.date_format("purchase_date", "yyyy-MM").alias("m"), "order_total").collect():
        values.setdefault(r.m, []).append(r.order_total)
    for r in jobs.approx_order_value_quantiles(spark, sf001).collect():
        vals = sorted(values[r.month])
        n = len(vals)
        assert r.orders == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 0), (r.month, q)
