-- Monthly profit and loss over lines costed with the strict boundary, with entered expenses per month.
WITH s AS (
  SELECT strftime(order_datetime, '%Y') AS year, strftime(order_datetime, '%m') AS month,
         count(DISTINCT source_order_id)::BIGINT AS order_count, sum(quantity)::BIGINT AS unit_count,
         sum(product_sales) AS product_sales,
         sum(shipping_credits + gift_wrap_credits + promotional_rebates + sales_tax_collected
             + marketplace_facilitator_tax + transaction_fees + other + selling_fees + fba_fees) AS selling_fees,
         sum(CASE WHEN type = 'Refund' THEN cost * quantity ELSE -cost * quantity END) AS cogs
  FROM costed_lines_strict GROUP BY ALL
), e AS (
  SELECT strftime(expense_datetime, '%Y') AS year, strftime(expense_datetime, '%m') AS month,
         sum(CASE WHEN type IS NOT NULL AND lower(rtrim(type)) NOT IN ('salary', 'rent') THEN total END) AS expenses,
         sum(CASE WHEN lower(rtrim(type)) IN ('salary', 'rent') THEN total END) AS sga
  FROM expense_load GROUP BY ALL
)
SELECT s.year, s.month, order_count, unit_count, product_sales::DECIMAL(33,2) AS product_sales,
       selling_fees::DECIMAL(38,2) AS selling_fees, cogs::DECIMAL(38,2) AS cogs,
       coalesce(e.expenses, 0)::DECIMAL(23,2) AS expenses, coalesce(e.sga, 0)::DECIMAL(23,2) AS sga,
       (product_sales + selling_fees + cogs + coalesce(e.expenses, 0) + coalesce(e.sga, 0))::DECIMAL(38,2) AS net_income
FROM s LEFT JOIN e ON s.year = e.year AND s.month = e.month
