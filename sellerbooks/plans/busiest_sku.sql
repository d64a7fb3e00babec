-- The SKU with the most order and refund lines (ties: smallest SKU).
SELECT sku FROM sku_orders_view GROUP BY sku ORDER BY count(*) DESC, sku LIMIT 1
