-- Every cost version of the SKU with the most versions (ties: smallest SKU).
SELECT sku, cost, start_date, end_date FROM sku_cost_load WHERE sku = (SELECT sku FROM sku_cost_load GROUP BY sku ORDER BY count(*) DESC, sku LIMIT 1)
