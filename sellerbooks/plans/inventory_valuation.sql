-- Current stock valued at the open cost version.
SELECT i.source_name, i.sku, i.quantity_total, c.cost, (i.quantity_total * c.cost)::DECIMAL(34,2) AS value
FROM inventory_load i LEFT JOIN (SELECT sku, cost FROM sku_cost_load WHERE end_date IS NULL) c ON i.sku = c.sku
