-- Refunded share of sold units per SKU.
WITH s AS (
  SELECT sku,
         coalesce(sum(CASE WHEN type = 'Order' THEN quantity END), 0)::BIGINT AS sold_units,
         coalesce(sum(CASE WHEN type = 'Refund' THEN quantity END), 0)::BIGINT AS refunded_units,
         count(DISTINCT CASE WHEN type = 'Refund' THEN source_order_id END)::BIGINT AS refund_orders,
         coalesce(sum(CASE WHEN type = 'Refund' THEN product_sales END), 0)::DECIMAL(33,2) AS refund_amount
  FROM sku_orders_view GROUP BY sku
)
SELECT sku, sold_units, refunded_units, refund_orders,
       CASE WHEN sold_units <> 0 THEN CAST(refunded_units AS DOUBLE) / sold_units END AS refund_rate, refund_amount
FROM s
