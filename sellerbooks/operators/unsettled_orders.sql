-- Shipped orders idle for 14 days before the newest pull with no settled order line.
WITH w AS (SELECT max(pulled_at) AS now_ts FROM order_feed)
SELECT s.order_id, s.purchase_date, s.last_update_date, s.order_total,
       CAST(floor((epoch(w.now_ts) - epoch(s.last_update_date)) / 86400) AS INT) AS days_waiting
FROM order_state_rows s, w
WHERE s.order_status = 'Shipped' AND s.last_update_date < w.now_ts - INTERVAL 14 DAY
  AND s.order_id NOT IN (SELECT source_order_id FROM settlement_ledger WHERE event_type = 'Order')
