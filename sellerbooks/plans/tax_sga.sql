-- Salary and rent by month and type in the newest expense year.
SELECT CAST(month(expense_datetime) AS INT) AS month, sum(total)::DECIMAL(23,2) AS amount, type AS expense_type
FROM expense_load, latest_expense_month
WHERE year(expense_datetime) = y AND lower(rtrim(type)) IN ('salary', 'rent')
GROUP BY 1, type
