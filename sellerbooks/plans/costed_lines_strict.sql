-- Order and refund lines with the cost version in force (start before, end after the line's time).
SELECT o.*, c.cost
FROM sku_orders_view o JOIN sku_cost_load c
  ON o.sku = c.sku AND CAST(c.start_date AS TIMESTAMP) < o.order_datetime
 AND (c.end_date IS NULL OR CAST(c.end_date AS TIMESTAMP) > o.order_datetime)
