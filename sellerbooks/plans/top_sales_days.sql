-- The 50 best sales days of all time, numbered from the best.
WITH d AS (
  SELECT strftime(posted_dt, '%Y-%m-%d') AS posted_dt,
         sum(product_charges + shipping_charges + giftwrap_charges + product_charges_tax
             + shipping_charges_tax + giftwrap_charges_tax)::DECIMAL(38,2) AS sales
  FROM settlement_ledger GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY sales DESC, posted_dt ASC NULLS LAST) AS INT) AS id, posted_dt, sales
FROM d ORDER BY sales DESC, posted_dt ASC NULLS LAST LIMIT 50
