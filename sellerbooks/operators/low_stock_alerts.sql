-- Applied supply rows whose in-stock quantity falls to or below 5 from above it.
WITH applied AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN in_stock_qty <> 0 OR total_qty <> 0 THEN 1 ELSE 0 END)
                OVER (PARTITION BY source_name, sku ORDER BY pulled_at, pull_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS started
    FROM inventory_winners
  ) WHERE started = 1
), p AS (
  SELECT source_name, sku, pull_id, pulled_at,
         lag(in_stock_qty) OVER (PARTITION BY source_name, sku ORDER BY pulled_at, pull_id) AS previous_instock,
         in_stock_qty AS quantity_instock
  FROM applied
)
SELECT * FROM p WHERE previous_instock > 5 AND quantity_instock <= 5
