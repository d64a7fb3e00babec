-- Stock on hand by the age of its receipts, newest receipts first.
WITH seen AS (
  SELECT shipment_id, i.seller_sku AS sku, min(pulled_at) AS received_at
  FROM (SELECT *, unnest(items) AS i FROM inbound_feed) WHERE i.quantity_received > 0 GROUP BY ALL
), receipts AS (
  SELECT s.source_name, i.sku, quantity_received AS units, received_at,
         CAST(floor(date_diff('second', received_at, (SELECT max(pulled_at) FROM supply_reports)) / 86400.0) AS BIGINT) AS days
  FROM inbound_items i JOIN inbound_load s ON s.ext_shipment_id = i.inbound_shipment_id
  JOIN seen ON seen.shipment_id = i.inbound_shipment_id AND seen.sku = i.sku
  WHERE quantity_received > 0
), running AS (
  SELECT *, sum(units) OVER (PARTITION BY source_name, sku ORDER BY received_at DESC, days ROWS UNBOUNDED PRECEDING) - units AS newer
  FROM receipts
), stock AS (
  SELECT source_name, sku, quantity_total AS on_hand FROM inventory_load WHERE quantity_total > 0
), used AS (
  SELECT source_name, sku, on_hand, days, greatest(0, least(units, on_hand - newer)) AS units FROM stock LEFT JOIN running USING (source_name, sku)
)
SELECT source_name, sku, on_hand,
       CAST(coalesce(sum(units) FILTER (days <= 90), 0) AS BIGINT) AS units_0_90,
       CAST(coalesce(sum(units) FILTER (days BETWEEN 91 AND 180), 0) AS BIGINT) AS units_91_180,
       CAST(coalesce(sum(units) FILTER (days BETWEEN 181 AND 365), 0) AS BIGINT) AS units_181_365,
       CAST(coalesce(sum(units) FILTER (days > 365), 0) AS BIGINT) AS units_over_365,
       CAST(on_hand - coalesce(sum(units) FILTER (days IS NOT NULL), 0) AS BIGINT) AS undated_units
FROM used GROUP BY source_name, sku, on_hand
