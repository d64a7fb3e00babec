-- Daily sales since midnight 30 days before the newest header pull, with trailing 7- and 30-row windows.
WITH now_ts AS (SELECT max(timezone('UTC', pulled_at)) AS t FROM event_groups),
d AS (
  SELECT CAST(posted_dt AS DATE) AS posted,
         sum(product_charges + shipping_charges + giftwrap_charges + product_charges_tax
             + shipping_charges_tax + giftwrap_charges_tax) AS sales
  FROM settlement_ledger, now_ts
  WHERE posted_dt >= CAST(CAST(now_ts.t AS DATE) - 30 AS TIMESTAMP)
  GROUP BY 1
)
SELECT posted, sales::DECIMAL(38,2) AS sales,
       (sum(sales) OVER w7)::DECIMAL(38,2) AS sum_7d, (avg(sales) OVER w7)::DECIMAL(38,6) AS avg_7d,
       (sum(sales) OVER w30)::DECIMAL(38,2) AS sum_30d, (avg(sales) OVER w30)::DECIMAL(38,6) AS avg_30d
FROM d
WINDOW w7 AS (ORDER BY posted ROWS BETWEEN 6 PRECEDING AND CURRENT ROW),
       w30 AS (ORDER BY posted ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
