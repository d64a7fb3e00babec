-- Promotions of current pulls per month and promotion type.
SELECT strftime(timezone('UTC', posted_date), '%Y-%m') AS month, ctype AS promotion_type,
       count(*)::BIGINT AS promotions, count(DISTINCT pid)::BIGINT AS distinct_promotion_ids,
       coalesce(sum(amount), 0)::DECIMAL(23,2) AS amount
FROM (
  SELECT e.posted_date, p.promotion_type AS ctype, p.promotion_id AS pid, p.amount
  FROM (SELECT posted_date, unnest(items) AS it FROM current_events WHERE posted_date IS NOT NULL) e,
       (SELECT 1) dummy, unnest(e.it.promotions) AS u(p)
) GROUP BY 1, 2
