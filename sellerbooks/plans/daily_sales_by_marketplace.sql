-- Gross sales, sold units and orders per day and marketplace.
SELECT CAST(posted_dt AS DATE) AS day, marketplace,
       sum(product_charges + shipping_charges + giftwrap_charges + product_charges_tax
           + shipping_charges_tax + giftwrap_charges_tax)::DECIMAL(38,2) AS sales,
       coalesce(sum(CASE WHEN event_type = 'Order' THEN quantity END), 0)::BIGINT AS units,
       count(DISTINCT CASE WHEN event_type = 'Order' THEN source_order_id END)::BIGINT AS orders
FROM settlement_ledger WHERE posted_dt IS NOT NULL GROUP BY 1, 2
