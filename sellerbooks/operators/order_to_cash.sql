-- Ordered items beside what was settled, refunded and paid for them.
WITH latest AS (
  SELECT * FROM order_feed QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY last_update_date DESC, pull_id DESC) = 1
), ordered AS (
  SELECT order_id, i.order_item_id AS item, min(i.seller_sku) AS sku, min(order_status) AS order_status,
         coalesce(sum(i.quantity_ordered), 0) AS units, coalesce(sum(i.item_price), 0) AS amount
  FROM (SELECT *, unnest(items) AS i FROM latest) GROUP BY order_id, i.order_item_id
), settled AS (
  SELECT order_id, i.order_item_id AS item, event_list = 'ShipmentEventList' AS sale, i.quantity AS units,
         coalesce(list_sum(list_transform(list_filter(i.charges, lambda c: c.charge_type = 'Principal'), lambda c: c.amount)), 0) AS amount,
         CASE WHEN fund_transfer_status = 'Succeeded' THEN fund_transfer_date END AS paid
  FROM (SELECT e.*, h.fund_transfer_status, h.fund_transfer_date, unnest(items) AS i
        FROM current_events e JOIN current_headers h ON h.group_id = e.group_id)
), sums AS (
  SELECT order_id, item, sum(units) FILTER (sale) AS su, sum(amount) FILTER (sale) AS sa,
         sum(units) FILTER (NOT sale) AS ru, sum(amount) FILTER (NOT sale) AS ra, max(paid) FILTER (sale) AS paid_at
  FROM settled GROUP BY ALL
)
SELECT o.order_id, o.item AS order_item_id, sku, order_status, CAST(units AS BIGINT) AS ordered_units,
       CAST(coalesce(su, 0) AS BIGINT) AS settled_units, CAST(coalesce(ru, 0) AS BIGINT) AS refunded_units,
       CAST(amount AS DECIMAL(23,2)) AS ordered_amount, CAST(coalesce(sa, 0) AS DECIMAL(23,2)) AS settled_amount,
       CAST(coalesce(ra, 0) AS DECIMAL(23,2)) AS refunded_amount, CAST(amount - coalesce(sa, 0) AS DECIMAL(24,2)) AS open_amount, paid_at
FROM ordered o LEFT JOIN sums s ON s.order_id = o.order_id AND s.item = o.item
