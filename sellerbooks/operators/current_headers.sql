-- Newest header row of each settlement group (ties: larger pull id).
SELECT * EXCLUDE (rn) FROM (
  SELECT g.*, row_number() OVER (PARTITION BY group_id ORDER BY pulled_at DESC, pull_id DESC) AS rn
  FROM event_groups g
) WHERE rn = 1
