-- Fee rates per SKU and month of order lines.
WITH s AS (
  SELECT sku, strftime(order_datetime, '%Y-%m') AS month, sum(quantity)::BIGINT AS units,
         sum(product_sales)::DECIMAL(33,2) AS product_sales, sum(selling_fees)::DECIMAL(33,2) AS selling_fees,
         sum(fba_fees)::DECIMAL(33,2) AS fba_fees
  FROM sku_orders_view WHERE type = 'Order' AND order_datetime IS NOT NULL GROUP BY 1, 2
)
SELECT *, CASE WHEN product_sales <> 0 THEN CAST(-selling_fees AS DOUBLE) / CAST(product_sales AS DOUBLE) END
            AS selling_fee_rate,
       CASE WHEN units <> 0 THEN CAST(-fba_fees AS DOUBLE) / CAST(units AS DOUBLE) END AS fba_fee_per_unit
FROM s
