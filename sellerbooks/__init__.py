"""Back-office analytics for an online-marketplace seller, built on Spark DataFrames.

The library turns landed marketplace API pages (settlements, inventory supply,
inbound shipments, orders) and uploaded CSV files (catalog, unit costs) into a
typed money ledger and a small warehouse of dimensions, then reports profit and
loss, SKU margins, stock cover, rolling sales, tax summaries and audits.

Every operator is a function from DataFrames to a DataFrame; Catalyst plans and
runs the work.  Money is ``decimal(13,2)`` throughout and sums widen exactly.
"""

__all__ = ["session"]
