-- Year and month of the newest accepted expense.
SELECT year(max(expense_datetime)) AS y, month(max(expense_datetime)) AS m FROM expense_load
