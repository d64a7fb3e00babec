-- Marketplace expense events of current pulls, per group, local time and type.
WITH cur AS (
  SELECT group_id, pull_id, group_start, original_total.currency AS currency_code FROM current_headers
), adj AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT a.*, c.currency_code, row_number() OVER (PARTITION BY a.pull_id, a.page_no, a.pos) AS rn
    FROM adjustment_events a JOIN cur c ON a.group_id = c.group_id AND a.pull_id = c.pull_id
  ) WHERE rn = 1 AND (items IS NULL OR len(items) = 0)
), fee AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT f.*, c.currency_code, c.group_start, row_number() OVER (PARTITION BY f.pull_id, f.page_no, f.pos) AS rn
    FROM fee_events f JOIN cur c ON f.group_id = c.group_id AND f.pull_id = c.pull_id
  ) WHERE rn = 1
), ads AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT p.*, c.currency_code, row_number() OVER (PARTITION BY p.pull_id, p.page_no, p.pos) AS rn
    FROM ads_payments p JOIN cur c ON p.group_id = c.group_id AND p.pull_id = c.pull_id
  ) WHERE rn = 1
), parts AS (
  SELECT group_id AS feg_id, posted_date AS at_ts, adjustment_type AS type, adjustment_type AS description,
         sum(coalesce(amount, 0)) AS total, any_value(currency_code) AS currency_code
  FROM adj GROUP BY group_id, posted_date, adjustment_type
  UNION ALL
  SELECT group_id, group_start, fee_type, fee_type, sum(coalesce(amount, 0)), any_value(currency_code)
  FROM (SELECT group_id, group_start, currency_code, unnest(fees, recursive := true) FROM fee)
  GROUP BY group_id, group_start, fee_type
  UNION ALL
  SELECT group_id, posted_date, 'Advertising',
         array_to_string(list_sort(list_distinct(list(invoice_id))), ', '),
         sum(coalesce(transaction_value, 0)), any_value(currency_code)
  FROM ads GROUP BY group_id, posted_date
)
SELECT feg_id, date_trunc('second', timezone('UTC', at_ts)) AS expense_dt, type, max(description) AS description,
       sum(total)::DECIMAL(23,2) AS total, any_value(currency_code) AS currency_code
FROM parts GROUP BY feg_id, date_trunc('second', timezone('UTC', at_ts)), type
