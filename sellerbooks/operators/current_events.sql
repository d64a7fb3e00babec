-- Settlement event rows of each group's current pull, each landed row once.
SELECT * EXCLUDE (rn) FROM (
  SELECT e.*, h.original_total.currency AS currency_code,
         row_number() OVER (PARTITION BY e.pull_id, e.page_no, e.pos) AS rn
  FROM settlement_events e
  JOIN current_headers h ON e.group_id = h.group_id AND e.pull_id = h.pull_id
) WHERE rn = 1
