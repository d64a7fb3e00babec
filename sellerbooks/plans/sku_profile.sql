-- The busiest SKU with its description, vendor and vendor description.
SELECT s.sku, s.description, s.vendor_name, v.description AS vendor_description
FROM ensure_skus s JOIN vendor_list v ON s.vendor_name = v.vendor_name
WHERE s.sku = (SELECT sku FROM busiest_sku)
