-- Order and refund lines with the cost version whose date range contains the line's date.
SELECT o.*, c.cost
FROM sku_orders_view o JOIN sku_cost_load c
  ON o.sku = c.sku AND CAST(o.order_datetime AS DATE) >= c.start_date
 AND (c.end_date IS NULL OR CAST(o.order_datetime AS DATE) <= c.end_date)
