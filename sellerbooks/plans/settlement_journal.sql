-- Entries per settlement group, month and account, balanced by a clearing account.
WITH buckets AS (
  UNPIVOT (SELECT l.group_id, strftime(coalesce(l.posted_date, h.group_start), '%Y-%m') AS month, coalesce(event_type, '') AS kind,
                  product_charges, product_charges_tax, shipping_charges, shipping_charges_tax, giftwrap_charges,
                  giftwrap_charges_tax, marketplace_facilitator_tax, promotional_rebates, selling_fees, fba_fees, other_fees
           FROM ledger_lines l JOIN current_headers h USING (group_id))
  ON COLUMNS(* EXCLUDE (group_id, month, kind)) INTO NAME bucket VALUE amount
), entries AS (
  SELECT group_id, month, kind || ':' || bucket AS account, amount FROM buckets
  UNION ALL
  SELECT feg_id, strftime(expense_dt, '%Y-%m'), 'expense:' || coalesce(type, ''), total FROM settlement_expense_events
), sums AS (
  SELECT group_id, month, account, sum(amount) AS amount FROM entries GROUP BY ALL HAVING sum(amount) <> 0
), balanced AS (
  SELECT * FROM sums
  UNION ALL SELECT group_id, month, 'clearing', -sum(amount) FROM sums GROUP BY ALL
)
SELECT b.group_id, month, account, source_name, currency_code, CAST(amount AS DECIMAL(38,2)) AS amount,
       b.group_id IN (SELECT group_id FROM currency_violations) AS held
FROM balanced b JOIN settlement_groups_current g ON g.ext_financial_event_group_id = b.group_id
