-- Net income of each SKU-month beside the previous calendar month's.
SELECT c.sku, c.year, c.month, c.net_income, p.net_income AS previous_net_income,
       (c.net_income - p.net_income)::DECIMAL(38,2) AS change
FROM sku_monthly_pl c LEFT JOIN sku_monthly_pl p
  ON c.sku = p.sku
 AND make_date(CAST(p.year AS INT), CAST(p.month AS INT), 1) + INTERVAL 1 MONTH
     = make_date(CAST(c.year AS INT), CAST(c.month AS INT), 1)
