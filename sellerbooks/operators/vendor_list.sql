-- Vendors of the SKU table plus the placeholder vendor.
SELECT DISTINCT vendor_name, NULL::VARCHAR AS description FROM (
  SELECT vendor_name FROM ensure_skus WHERE vendor_name IS NOT NULL UNION ALL SELECT 'Unknown')
