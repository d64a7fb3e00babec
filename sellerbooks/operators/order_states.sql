-- Newest landed state of each order, without its items.
SELECT * EXCLUDE (items) FROM order_state_rows
