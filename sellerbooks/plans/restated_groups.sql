-- Consecutive header pulls of a group whose total or event count changed.
WITH p AS (
  SELECT DISTINCT group_id, pull_id, pulled_at, original_total.amount AS total FROM event_groups
), c AS (
  SELECT group_id, pull_id, count(DISTINCT (page_no, pos)) AS n FROM settlement_events GROUP BY 1, 2
), s AS (
  SELECT p.*, coalesce(c.n, 0)::BIGINT AS event_count FROM p LEFT JOIN c USING (group_id, pull_id)
), q AS (
  SELECT group_id, lag(pull_id) OVER k AS previous_pull_id, pull_id, lag(total) OVER k AS previous_total, total,
         lag(event_count) OVER k AS previous_event_count, event_count
  FROM s WINDOW k AS (PARTITION BY group_id ORDER BY pulled_at, pull_id)
)
SELECT * FROM q WHERE previous_pull_id IS NOT NULL
  AND (total IS DISTINCT FROM previous_total OR event_count <> previous_event_count)
