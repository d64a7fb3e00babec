-- Lost and damaged units per account and SKU against the reimbursements for them.
WITH moved AS (
  SELECT DISTINCT adjustment_id, source_name, seller_sku AS sku, reason, coalesce(quantity, 0) AS q FROM stock_adjustments
), claims AS (
  SELECT source_name, sku, -coalesce(sum(q) FILTER (reason = 'Lost'), 0) AS lost,
         -coalesce(sum(q) FILTER (reason = 'Damaged'), 0) AS damaged, coalesce(sum(q) FILTER (reason = 'Found'), 0) AS found
  FROM moved GROUP BY 1, 2 HAVING count(*) FILTER (reason IN ('Lost', 'Damaged')) > 0
), signed AS (
  SELECT h.source_name, l.sku, l.total, CASE l.event_type WHEN 'COMPENSATED_CLAWBACK' THEN -l.quantity ELSE l.quantity END AS q
  FROM ledger_lines l JOIN current_headers h USING (group_id)
  WHERE l.list_kind = 'AdjustmentEventList'
    AND l.event_type IN ('WAREHOUSE_LOST', 'WAREHOUSE_DAMAGE', 'COMPENSATED_CLAWBACK')
), paid AS (SELECT source_name, sku, sum(q) AS units, sum(total) AS amount FROM signed GROUP BY 1, 2)
SELECT c.source_name, c.sku, lost::BIGINT AS lost_units, damaged::BIGINT AS damaged_units, found::BIGINT AS found_units,
       coalesce(units, 0)::BIGINT AS reimbursed_units, coalesce(amount, 0)::DECIMAL(33,2) AS reimbursed_amount,
       (lost + damaged - found - coalesce(units, 0))::BIGINT AS open_units
FROM claims c LEFT JOIN paid p ON p.source_name = c.source_name AND p.sku = c.sku
