-- Stock versions per (account, SKU): applied rows that insert the key or change a quantity.
WITH applied AS (
  SELECT * FROM (
    SELECT *, max(CASE WHEN in_stock_qty <> 0 OR total_qty <> 0 THEN 1 ELSE 0 END)
                OVER (PARTITION BY source_name, sku ORDER BY pulled_at, pull_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS started
    FROM inventory_winners
  ) WHERE started = 1
), marked AS (
  SELECT *, lag(in_stock_qty) OVER k AS p_in, lag(total_qty) OVER k AS p_tot,
         row_number() OVER k AS n
  FROM applied WINDOW k AS (PARTITION BY source_name, sku ORDER BY pulled_at, pull_id)
)
SELECT source_name, sku, pulled_at AS valid_from,
       lead(pulled_at) OVER (PARTITION BY source_name, sku ORDER BY pulled_at, pull_id) AS valid_to,
       in_stock_qty AS quantity_instock, total_qty AS quantity_total
FROM marked WHERE n = 1 OR p_in <> in_stock_qty OR p_tot <> total_qty
