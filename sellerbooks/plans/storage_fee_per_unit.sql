-- Storage fees of an account's month over its average end-of-day stock, counted day by day.
WITH fees AS (
  SELECT h.source_name, date_trunc('month', e.expense_dt)::DATE AS m, -sum(e.total)::DOUBLE AS fee
  FROM settlement_expense_events e JOIN current_headers h ON h.group_id = e.feg_id
  WHERE lower(e.type) LIKE '%storage%' GROUP BY 1, 2 HAVING sum(e.total) <> 0
), days AS (
  SELECT *, CAST(unnest(generate_series(m, last_day(m), INTERVAL 1 DAY)) AS DATE) AS d FROM fees
), stock AS (
  SELECT days.source_name, v.sku, m, fee, sum(v.quantity_total)::DOUBLE / day(last_day(m)) AS avg_units
  FROM days JOIN inventory_change_history v
    ON v.source_name = days.source_name AND timezone('UTC', v.valid_from) <= d + INTERVAL '23:59:59'
   AND (v.valid_to IS NULL OR d + INTERVAL '23:59:59' < timezone('UTC', v.valid_to))
  GROUP BY 1, 2, 3, 4 HAVING sum(v.quantity_total) > 0
), sold AS (
  SELECT h.source_name, l.sku, date_trunc('month', timezone('UTC', l.posted_date))::DATE AS m, sum(l.quantity) AS units
  FROM ledger_lines l JOIN current_headers h USING (group_id) WHERE l.event_type = 'Order' GROUP BY 1, 2, 3
), rated AS (SELECT *, fee / sum(avg_units) OVER (PARTITION BY source_name, m) AS per_unit FROM stock)
SELECT strftime(r.m, '%Y-%m') AS month, r.source_name, r.sku, avg_units, per_unit AS fee_per_unit,
       per_unit * avg_units AS storage_fee, coalesce(units, 0)::BIGINT AS units_sold
FROM rated r LEFT JOIN sold s ON s.source_name = r.source_name AND s.sku = r.sku AND s.m = r.m
