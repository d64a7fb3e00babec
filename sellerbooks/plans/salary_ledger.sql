-- Salary expenses in time order.
SELECT expense_datetime, description, total FROM expense_load WHERE lower(rtrim(type)) = 'salary'
