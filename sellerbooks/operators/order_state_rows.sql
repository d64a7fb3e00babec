-- Newest landed state of each order, with item count and ordered units.
SELECT order_id, purchase_date, last_update_date, order_status, fulfillment_channel, marketplace_id,
       order_total.amount AS order_total, CAST(len(items) AS INT) AS item_count,
       CAST(coalesce(list_sum(list_transform(items, lambda i: coalesce(i.quantity_ordered, 0))), 0) AS BIGINT)
         AS unit_count,
       items
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY last_update_date DESC, pull_id DESC) AS rn
  FROM order_feed
) WHERE rn = 1
