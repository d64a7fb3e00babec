-- Orders, units and value per purchase month, channel and status.
SELECT strftime(timezone('UTC', purchase_date), '%Y-%m') AS month, fulfillment_channel, order_status,
       count(*)::BIGINT AS orders, sum(unit_count)::BIGINT AS units, sum(order_total)::DECIMAL(23,2) AS order_value
FROM order_state_rows GROUP BY 1, 2, 3
