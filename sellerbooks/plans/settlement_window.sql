-- Groups whose current header starts in the day before the newest header pull.
WITH w AS (SELECT max(pulled_at) AS end_ts FROM event_groups)
SELECT h.group_id, h.group_start, h.processing_status, h.pull_id
FROM current_headers h, w
WHERE h.group_start >= w.end_ts - INTERVAL 1 DAY AND h.group_start < w.end_ts
