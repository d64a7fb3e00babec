-- Ledger lines of any type that no cost version covers under the strict boundary.
SELECT l.source_order_id, l.sku, l.posted_dt, NULL::DECIMAL(13,2) AS cost
FROM settlement_ledger l
WHERE NOT EXISTS (
  SELECT 1 FROM sku_cost_load c
  WHERE c.sku = l.sku AND CAST(c.start_date AS TIMESTAMP) < l.posted_dt
    AND (c.end_date IS NULL OR CAST(c.end_date AS TIMESTAMP) > l.posted_dt))
