-- Monthly margin history of the busiest SKU.
SELECT * FROM sku_monthly_pl WHERE sku = (SELECT sku FROM busiest_sku)
