-- Storage and inbound-transport fees per month and type.
SELECT strftime(expense_dt, '%Y-%m') AS month, type, sum(total)::DECIMAL(33,2) AS total, count(*)::BIGINT AS events
FROM settlement_expense_events
WHERE lower(type) LIKE '%storage%' OR lower(type) LIKE '%inbound%' GROUP BY 1, 2
