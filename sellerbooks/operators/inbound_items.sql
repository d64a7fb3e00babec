-- Shipment items: the last sighting whose received quantity differs from the sighting before it.
WITH obs AS (
  SELECT shipment_id, pulled_at, pull_id, item_pos, items[item_pos] AS it FROM (
    SELECT shipment_id, pulled_at, pull_id, items, unnest(generate_series(1, len(items))) AS item_pos
    FROM inbound_feed)
), seq AS (
  SELECT shipment_id, it.seller_sku AS sku, it.quantity_shipped AS quantity_shipped,
         it.quantity_in_case AS quantity_in_case, it.quantity_received AS quantity_received,
         pulled_at, pull_id, item_pos,
         row_number() OVER k AS n, lag(it.quantity_received) OVER k AS prev
  FROM obs WINDOW k AS (PARTITION BY shipment_id, it.seller_sku ORDER BY pulled_at, pull_id, item_pos)
), taken AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id, sku ORDER BY pulled_at DESC, pull_id DESC, item_pos DESC) AS z
  FROM seq WHERE n = 1 OR quantity_received IS DISTINCT FROM prev
)
SELECT shipment_id AS inbound_shipment_id, sku, quantity_shipped, quantity_in_case, quantity_received
FROM taken WHERE z = 1
