-- The 20 SKUs with the most ordered units (exact).
SELECT CAST(row_number() OVER (ORDER BY u DESC, sku) AS INT) AS rank, sku, u::BIGINT AS est_units FROM (
  SELECT sku, sum(quantity) AS u FROM settlement_ledger WHERE event_type = 'Order' GROUP BY sku
) ORDER BY u DESC, sku LIMIT 20
