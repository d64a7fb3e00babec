-- Placeholder SKUs still lacking a vendor or description.
SELECT DISTINCT sku FROM ensure_skus WHERE lower(vendor_name) = 'unknown' OR lower(description) = 'unknown'
