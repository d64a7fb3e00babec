-- Distinct orders and ordered units of the default order pull.
SELECT count(DISTINCT order_id)::BIGINT AS order_count, coalesce(sum(quantity_ordered), 0)::BIGINT AS unit_count
FROM order_pull
