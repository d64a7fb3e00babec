-- Order and refund lines with the unit cost in force (strict boundary).
SELECT order_datetime, sku, source_order_id, type, quantity, product_sales, total, cost
FROM costed_lines_strict
