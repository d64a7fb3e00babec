-- Catalog SKUs plus placeholders for SKUs named by the ledger, the inventory or inbound items.
SELECT sku, vendor_name, title, description FROM sku_catalog_load
UNION ALL
SELECT DISTINCT sku, 'Unknown', 'Unknown', 'Unknown' FROM (
  SELECT sku FROM settlement_ledger UNION ALL SELECT sku FROM inventory_load
  UNION ALL SELECT sku FROM inbound_items
) m WHERE sku IS NOT NULL AND sku NOT IN (SELECT sku FROM sku_catalog_load)
