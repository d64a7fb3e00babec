"""Publishing the warehouse tables and reading them back."""

from __future__ import annotations

import pytest

from sellerbooks.plans.books import Books
from sellerbooks.sources import warehouse


def test_round_trip_with_declared_columns(spark, data_dir, tmp_path):
    books, target = Books(spark, f"{data_dir}/sf0.001"), f"{tmp_path}/warehouse"
    want = books.ledger.count()
    assert set(warehouse.publish(books, target, allow_rejects=True)) == set(warehouse.TABLES)
    for name in warehouse.TABLES:
        derived, stored = warehouse.derived_table(books, name), warehouse.read_table(spark, target, name)
        assert {(f.name, f.dataType) for f in derived.schema} >= {(f.name, f.dataType) for f in stored.schema}, name
    assert warehouse.read_table(spark, target, "financial_shipment_events").count() == want
    assert warehouse.read_table(spark, target, "vendors").filter("vendor_name = 'Unknown'").count() == 1


def test_rejected_lines_stop_the_load_and_are_written(spark, data_dir, tmp_path):
    with pytest.raises(warehouse.RejectedLines, match="rejected_catalog_lines"):
        warehouse.publish(Books(spark, f"{data_dir}/sf0.001"), f"{tmp_path}/warehouse")
    rejects = warehouse.read_table(spark, f"{tmp_path}/warehouse", "rejected_catalog_lines")
    assert rejects.count() and rejects.filter("reason is null").count() == 0
    assert [p.name for p in (tmp_path / "warehouse").iterdir() if not p.name.startswith("rejected")] == []
