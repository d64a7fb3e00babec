-- Advertising spend against product sales per month.
WITH a AS (
  SELECT strftime(expense_dt, '%Y-%m') AS month, -sum(total) AS ad_spend
  FROM settlement_expense_events WHERE type = 'Advertising' GROUP BY 1
), s AS (
  SELECT strftime(order_datetime, '%Y-%m') AS month, sum(product_sales) AS product_sales
  FROM sku_orders_view WHERE order_datetime IS NOT NULL GROUP BY 1
)
SELECT coalesce(a.month, s.month) AS month, coalesce(a.ad_spend, 0)::DECIMAL(33,2) AS ad_spend,
       coalesce(s.product_sales, 0)::DECIMAL(33,2) AS product_sales,
       CASE WHEN coalesce(s.product_sales, 0) <> 0
            THEN CAST(coalesce(a.ad_spend, 0) AS DOUBLE) / CAST(s.product_sales AS DOUBLE) END AS ad_ratio
FROM a FULL OUTER JOIN s ON a.month = s.month
