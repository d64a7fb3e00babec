"""Physical plans: built-in expressions only, a broadcast cost join, one shuffle for copies and compaction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sellerbooks import jobs
from sellerbooks.functions.money import BUCKETS
from sellerbooks.operators import settlement
from sellerbooks.plans import books, stocktaking
from sellerbooks.sources.landed import SETTLEMENT_EVENTS


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_pl_runs_without_python_and_broadcasts_costs(spark, sf001):
    plan = plan_of(jobs.monthly_pl(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "BroadcastNestedLoopJoin" not in plan and "CartesianProduct" not in plan


def test_ledger_copies_and_compaction_share_one_shuffle(spark, sf001):
    plan = plan_of(jobs.settlement_ledger(spark, sf001))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    # Event rows are hash partitioned once on (group_id, order_id); duplicate removal and compaction
    # both run on that partitioning, so no other exchange involves the order id.
    on_orders = [line for line in exchanges if "order_id" in line]
    assert len(on_orders) == 1 and "REPARTITION_BY_COL" in on_orders[0]


@pytest.mark.parametrize("job", [
    jobs.fee_anomalies,
    jobs.top_sales_days,
])
def test_lines_are_compacted_in_sorted_order(spark, sf001, job):
    """Hash tables would hold all lines of a task, once for each aggregate; a sort can spill them."""
    aggregates = [line for line in plan_of(job(spark, sf001)).splitlines() if "Aggregate(" in line and "keys=[group_id" in line.replace("key=", "keys=")]
    on_orders = [line for line in aggregates if "source_order_id" in line.split("functions=")[0]]
    assert on_orders and all("SortAggregate" in line for line in on_orders)


@pytest.mark.parametrize("job", [
    jobs.top_sales_days,
    jobs.refund_rate_by_sku,
    jobs.cost_gap_lines,
    jobs.advertising_cost_ratio,
    jobs.sku_performance,
    jobs.rolling_sales,
    jobs.settlement_ledger,
    jobs.sku_orders_view,
    jobs.fee_rate_by_sku_month,
    jobs.effective_cost_join,
    jobs.replenishment,
])
def test_partitions_of_ledger_lines_grow_with_the_landed_events(spark, sf001, job, monkeypatch):
    """With the session's number of partitions alone, each task would sort more lines as the input grows."""
    monkeypatch.setattr(settlement, "EVENTS_PER_TASK", 100)
    parts = -(-spark.read.parquet(f"{sf001}/settlement_events.parquet").count() // 100)
    on_orders = [line for line in plan_of(job(spark, sf001)).splitlines() if "REPARTITION_BY" in line and "order_id" in line]
    assert on_orders and all(f", {parts})" in line for line in on_orders)


def test_partitions_of_stock_movements_grow_with_the_landed_rows(spark, sf001, monkeypatch):
    """Sales are matched with refunds by order, receipts by shipment; both would sort more rows per task as the input grows."""
    monkeypatch.setattr(settlement, "EVENTS_PER_TASK", 100)
    monkeypatch.setattr(stocktaking, "SHIPMENTS_PER_TASK", 10)
    count = lambda table: spark.read.parquet(f"{sf001}/{table}.parquet").count()
    exchanges = [line for line in plan_of(jobs.stock_reconciliation(spark, sf001)).splitlines() if "Exchange hashpartitioning" in line]
    on_orders = [line for line in exchanges if "order_id" in line]
    assert on_orders and all(f", {-(-count('settlement_events') // 100)})" in line for line in on_orders)
    assert any("(shipment_id" in line and f", {-(-count('inbound_feed') // 10)})" in line for line in exchanges)


@pytest.mark.parametrize("job", [
    jobs.effective_cost_join,
    jobs.cost_gap_lines,
    jobs.sku_performance,
    jobs.replenishment,
])
def test_many_costs_are_joined_without_sorting_the_lines(spark, sf001, job, monkeypatch):
    """Sorted by SKU, all ledger lines would lie in the session's number of partitions."""
    monkeypatch.setattr(books, "BROADCAST_COSTS", 0)
    joins = [line for line in plan_of(job(spark, sf001)).splitlines() if "Join" in line and "_c_sku" in line]
    assert joins and all("ShuffledHashJoin" in line for line in joins)


def test_lines_carry_amounts_that_fit_a_long(spark):
    """Wider decimals take twice the room in the shuffle and the sort, and much longer to add."""
    events = spark.createDataFrame([], SETTLEMENT_EVENTS).withColumn("currency_code", F.lit("USD"))
    lines = settlement.event_lines(events)
    assert all(lines.schema[bucket].dataType.precision <= 18 for bucket in BUCKETS)


def test_ledger_is_not_shuffled_by_group(spark, sf001):
    """A few groups hold all lines, so a shuffle by group would leave most tasks without any."""
    plan = plan_of(jobs.settlement_ledger(spark, sf001))
    assert "SortMergeJoin" not in plan


def test_settlement_scan_prunes_columns(spark, sf001):
    plan = plan_of(jobs.top_sales_days(spark, sf001))
    scan = [line for line in plan.splitlines() if "settlement_events" in line and "ReadSchema" in line]
    assert scan and "seller_order_id" not in scan[0]


def test_order_reports_read_only_the_item_fields_they_use(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", 5000)
    try:
        for job, unused in ((jobs.order_states, "order_item_id"), (jobs.fulfilment_channel_mix, "order_item_id"),
                            (jobs.order_pull, "title")):
            read = [x.split("ReadSchema")[1] for x in plan_of(job(spark, sf001)).splitlines() if "ReadSchema" in x]
            assert read and all("quantity_ordered" in x and unused not in x for x in read)
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
