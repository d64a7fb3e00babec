-- Current stock: the last applied row of each (account, SKU) that ever had stock.
SELECT sku, source_name, in_stock_qty AS quantity_instock, total_qty AS quantity_total, instock_date FROM (
  SELECT *, row_number() OVER (PARTITION BY source_name, sku ORDER BY pulled_at DESC, pull_id DESC) AS r,
         max(CASE WHEN in_stock_qty <> 0 OR total_qty <> 0 THEN 1 ELSE 0 END)
           OVER (PARTITION BY source_name, sku) AS stored
  FROM inventory_winners
) WHERE r = 1 AND stored = 1
