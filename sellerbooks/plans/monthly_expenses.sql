-- The newest expense month's expenses by type and description.
SELECT CAST(year(expense_datetime) AS INT) AS year, CAST(month(expense_datetime) AS INT) AS month,
       sum(total)::DECIMAL(23,2) AS total, type, description
FROM expense_load, latest_expense_month
WHERE year(expense_datetime) = y AND month(expense_datetime) = m
GROUP BY 1, 2, type, description
