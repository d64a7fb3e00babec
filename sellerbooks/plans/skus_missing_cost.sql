-- Distinct SKUs with ledger lines no cost version covers.
SELECT DISTINCT sku FROM orders_missing_cost
