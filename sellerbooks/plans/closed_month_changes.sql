-- Settled totals per account and month: as known when the month's books closed, and now.
WITH lines AS (
  SELECT group_id, pull_id, posted_date,
         list_sum(list_transform(i.fees, lambda x: coalesce(x.amount, 0))) AS fees,
         list_sum(list_transform(i.charges, lambda x: coalesce(x.amount, 0))) AS charges,
         list_sum(list_transform(i.promotions, lambda x: coalesce(x.amount, 0))) AS promotions,
         CASE WHEN event_list <> 'ChargebackEventList'
              THEN list_sum(list_transform(i.taxes_withheld, lambda x: coalesce(x.amount, 0))) END AS taxes
  FROM (SELECT *, unnest(items) AS i FROM (
    SELECT * FROM settlement_events QUALIFY row_number() OVER (PARTITION BY pull_id, page_no, pos) = 1))
), totals AS (
  SELECT group_id, pull_id, posted_date,
         coalesce(fees, 0) + coalesce(charges, 0) + coalesce(promotions, 0) + coalesce(taxes, 0) AS total FROM lines
  UNION ALL
  SELECT group_id, pull_id, posted_date, coalesce(i.total_amount, 0) FROM (SELECT *, unnest(items) AS i FROM (
    SELECT * FROM adjustment_events QUALIFY row_number() OVER (PARTITION BY pull_id, page_no, pos) = 1))
), months AS (
  SELECT DISTINCT date_trunc('month', posted_date) AS m, date_trunc('month', posted_date) + INTERVAL 1 MONTH + INTERVAL 21 DAY AS closing
  FROM totals WHERE posted_date IS NOT NULL
), closing_pulls AS (
  SELECT m, group_id, pull_id FROM event_groups, months WHERE pulled_at < closing
  QUALIFY row_number() OVER (PARTITION BY m, group_id ORDER BY pulled_at DESC, pull_id DESC) = 1
), both_sums AS (
  SELECT t.group_id, date_trunc('month', posted_date) AS m, total AS closed, NULL AS current
  FROM totals t JOIN closing_pulls c ON c.group_id = t.group_id AND c.pull_id = t.pull_id AND c.m = date_trunc('month', posted_date)
  UNION ALL
  SELECT t.group_id, date_trunc('month', posted_date), NULL, total
  FROM totals t JOIN current_headers h ON h.group_id = t.group_id AND h.pull_id = t.pull_id WHERE posted_date IS NOT NULL
), by_group AS (
  SELECT group_id, m, coalesce(sum(closed), 0) AS closed, coalesce(sum(current), 0) AS current FROM both_sums GROUP BY ALL
)
SELECT source_name, strftime(m, '%Y-%m') AS month, CAST(sum(closed) AS DECIMAL(33,2)) AS closed_total,
       CAST(sum(current) AS DECIMAL(33,2)) AS current_total, CAST(sum(current) - sum(closed) AS DECIMAL(34,2)) AS change,
       count(*) FILTER (closed <> current) AS changed_groups
FROM by_group JOIN current_headers USING (group_id) GROUP BY source_name, m
