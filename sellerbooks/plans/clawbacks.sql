-- Ledger lines of clawback adjustments.
SELECT event_type, posted_dt, source_order_id, marketplace, sku, quantity, other_fees, total, currency_code
FROM settlement_ledger WHERE lower(event_type) LIKE '%clawback%'
