-- Inbound-related marketplace fees per type.
SELECT type, sum(total)::DECIMAL(33,2) AS total FROM settlement_expense_events
WHERE lower(type) LIKE '%inbound%' GROUP BY type
