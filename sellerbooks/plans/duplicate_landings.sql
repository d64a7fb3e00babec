-- Landed rows that arrived more than once, per table and pull.
WITH k AS (
  SELECT 'settlement_events' AS table_name, pull_id, count(*) - 1 AS extra FROM settlement_events GROUP BY pull_id, page_no, pos
  UNION ALL SELECT 'adjustment_events', pull_id, count(*) - 1 FROM adjustment_events GROUP BY pull_id, page_no, pos
  UNION ALL SELECT 'fee_events', pull_id, count(*) - 1 FROM fee_events GROUP BY pull_id, page_no, pos
  UNION ALL SELECT 'ads_payments', pull_id, count(*) - 1 FROM ads_payments GROUP BY pull_id, page_no, pos
  UNION ALL SELECT 'event_groups', pull_id, count(*) - 1 FROM event_groups GROUP BY pull_id, group_id
)
SELECT table_name, pull_id, sum(extra)::BIGINT AS extra_rows FROM k WHERE extra > 0 GROUP BY 1, 2
