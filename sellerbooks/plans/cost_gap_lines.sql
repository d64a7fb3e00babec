-- Lines costed under the inclusive boundary that no version covers under the strict one.
SELECT i.order_datetime, i.sku, i.source_order_id, i.type, i.quantity, i.product_sales, i.cost
FROM costed_lines_inclusive i
WHERE NOT EXISTS (
  SELECT 1 FROM sku_cost_load c
  WHERE c.sku = i.sku AND CAST(c.start_date AS TIMESTAMP) < i.order_datetime
    AND (c.end_date IS NULL OR CAST(c.end_date AS TIMESTAMP) > i.order_datetime))
