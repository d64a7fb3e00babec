-- Net units and orders per SKU and Monday-started week.
SELECT sku, CAST(date_trunc('week', order_datetime) AS DATE) AS week_start,
       sum(CASE WHEN type = 'Refund' THEN -quantity ELSE quantity END)::BIGINT AS units,
       count(DISTINCT CASE WHEN type = 'Order' THEN source_order_id END)::BIGINT AS orders
FROM sku_orders_view WHERE order_datetime IS NOT NULL GROUP BY 1, 2
