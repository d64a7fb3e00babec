-- Units to reorder per SKU to reach 12 weeks of cover, rounded up to whole case packs.
WITH u AS (
  SELECT sku, sum(CASE WHEN type = 'Refund' THEN -quantity ELSE quantity END) AS units
  FROM sku_orders_view, settled_as_of w WHERE order_datetime > w.now_ts - INTERVAL 180 DAY GROUP BY sku
), h AS (SELECT sku, sum(quantity_total) AS on_hand FROM inventory_load GROUP BY sku
), ib AS (
  SELECT i.sku, sum(greatest(coalesce(i.quantity_shipped, 0) - coalesce(i.quantity_received, 0), 0)) AS inbound
  FROM inbound_items i JOIN inbound_load s ON i.inbound_shipment_id = s.ext_shipment_id
  WHERE s.condition_name NOT IN ('CLOSED', 'CANCELLED', 'DELETED') GROUP BY i.sku
), j AS (
  SELECT coalesce(u.sku, h.sku) AS sku, coalesce(u.units, 0) AS units, coalesce(h.on_hand, 0) AS on_hand, coalesce(ib.inbound, 0) AS inbound,
         CASE WHEN p.pack_size >= 1 THEN p.pack_size ELSE 1 END AS pack
  FROM u FULL JOIN h ON u.sku = h.sku LEFT JOIN ib ON coalesce(u.sku, h.sku) = ib.sku
  LEFT JOIN case_pack_upsert p ON coalesce(u.sku, h.sku) = p.sku
), n AS (SELECT *, units * 7 * 12 - 180 * (on_hand + inbound) AS need180 FROM j)
SELECT sku, units * 7.0 / 180 AS velocity, on_hand::BIGINT AS on_hand, inbound::BIGINT AS inbound,
       pack::BIGINT AS pack, (CAST(ceil(need180 / (180.0 * pack)) AS BIGINT) * pack)::BIGINT AS reorder_units
FROM n WHERE need180 > 0
