-- Order lines whose commission rate is more than 0.03 from the SKU's lower-median rate.
WITH l AS (
  SELECT source_order_id, sku, order_datetime,
         CAST(-selling_fees AS DOUBLE) / CAST(product_sales AS DOUBLE) AS rate
  FROM sku_orders_view WHERE type = 'Order' AND product_sales > 0
), r AS (
  SELECT sku, rate, row_number() OVER (PARTITION BY sku ORDER BY rate) AS i, count(*) OVER (PARTITION BY sku) AS n
  FROM l
), med AS (SELECT sku, rate AS usual_rate FROM r WHERE i = CAST(ceil(n / 2.0) AS BIGINT))
SELECT l.source_order_id, l.sku, l.order_datetime, l.rate, m.usual_rate
FROM l JOIN med m ON l.sku = m.sku WHERE abs(l.rate - m.usual_rate) > 0.03
