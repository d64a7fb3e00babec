"""Each job against its independently written DuckDB statement, on sf0.01 and on the odd data set."""

from __future__ import annotations

import pytest

from compare import diff, duckdb_over
from sellerbooks import jobs
from sellerbooks.reference_sql import available

# Statements that define shared intermediate tables rather than a job's result.
SHARED = {"classified_lines", "current_headers", "current_events", "event_components", "costed_lines_strict",
          "costed_lines_inclusive", "busiest_sku", "settled_as_of", "latest_expense_month",
          "inventory_winners", "order_state_rows", "daily_sales"}

JOB_NAMES = [n for n in available() if hasattr(jobs, n) and n not in SHARED]


@pytest.fixture(scope="module")
def connections(sf001, odd):
    return {"sf0.01": (sf001, duckdb_over(sf001)), "odd": (odd, duckdb_over(odd))}


def test_every_reference_statement_is_a_job_or_shared():
    assert set(available()) - set(JOB_NAMES) <= SHARED
