-- Units shipped but not received, per closed shipment and SKU.
SELECT i.inbound_shipment_id, i.sku, s.destination, coalesce(i.quantity_shipped, 0) AS quantity_shipped,
       coalesce(i.quantity_received, 0) AS quantity_received,
       coalesce(i.quantity_shipped, 0) - coalesce(i.quantity_received, 0) AS missing_units
FROM inbound_items i JOIN inbound_load s ON i.inbound_shipment_id = s.ext_shipment_id
WHERE s.condition_name = 'CLOSED' AND coalesce(i.quantity_received, 0) < coalesce(i.quantity_shipped, 0)
