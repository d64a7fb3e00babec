-- Landed event pulls with no header row for their (pull, group).
WITH r AS (
  SELECT DISTINCT 's' AS t, pull_id, group_id, page_no, pos FROM settlement_events
  UNION ALL SELECT DISTINCT 'a', pull_id, group_id, page_no, pos FROM adjustment_events
  UNION ALL SELECT DISTINCT 'f', pull_id, group_id, page_no, pos FROM fee_events
  UNION ALL SELECT DISTINCT 'p', pull_id, group_id, page_no, pos FROM ads_payments
)
SELECT pull_id, group_id, count(*)::BIGINT AS row_count, CAST(max(page_no) AS INT) AS max_page
FROM r WHERE NOT EXISTS (SELECT 1 FROM event_groups g WHERE g.pull_id = r.pull_id AND g.group_id = r.group_id)
GROUP BY 1, 2
