-- Entered expenses and marketplace expense events of the newest expense year, subtotalled then summed.
WITH a AS (
  SELECT CAST(month(expense_datetime) AS INT) AS month, type, sum(total) AS amount
  FROM expense_load, latest_expense_month WHERE year(expense_datetime) = y GROUP BY 1, 2
), b AS (
  SELECT CAST(month(expense_dt) AS INT) AS month, type, sum(total) AS amount
  FROM settlement_expense_events, latest_expense_month WHERE year(expense_dt) = y GROUP BY 1, 2
)
SELECT month, sum(amount)::DECIMAL(33,2) AS amount, type AS expense_type FROM (
  SELECT * FROM a WHERE amount <> 0 UNION ALL SELECT * FROM b WHERE amount <> 0
) GROUP BY month, type
