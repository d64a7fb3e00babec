-- Stocked SKUs with no cost version at all.
SELECT DISTINCT sku, quantity_total FROM inventory_load
WHERE quantity_total > 0 AND sku NOT IN (SELECT sku FROM sku_cost_load)
