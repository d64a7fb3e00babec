-- All order and refund lines of the busiest SKU.
SELECT * FROM sku_orders_view WHERE sku = (SELECT sku FROM busiest_sku)
