-- Listing of each SKU from its last processed supply row, for SKUs that ever had stock.
SELECT sku, asin AS sku_source_id, source_name, true AS active FROM (
  SELECT *, row_number() OVER (PARTITION BY sku ORDER BY pulled_at DESC, pull_id DESC, page_no DESC, pos DESC) AS r,
         max(CASE WHEN in_stock_qty > 0 OR total_qty > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY sku) AS listed
  FROM inventory_winners
) WHERE r = 1 AND listed = 1
