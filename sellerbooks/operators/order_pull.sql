-- Orders created in the seven days before the newest order-feed pull, one row per item.
WITH w AS (SELECT max(pulled_at) AS end_ts FROM order_feed),
sel AS (
  SELECT s.* FROM order_state_rows s, w
  WHERE s.purchase_date >= w.end_ts - INTERVAL 7 DAY AND s.purchase_date < w.end_ts
), flat AS (
  SELECT *, unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE items END) AS i FROM sel
)
SELECT order_id, purchase_date, last_update_date, order_status, fulfillment_channel, marketplace_id,
       order_total, i.order_item_id AS order_item_id, i.seller_sku AS seller_sku,
       i.quantity_ordered AS quantity_ordered, i.quantity_shipped AS quantity_shipped,
       i.item_price AS item_price
FROM flat
