-- Units shipped and received over all shipments.
SELECT sum(quantity_shipped)::BIGINT AS shipped, sum(quantity_received)::BIGINT AS received
FROM inbound_items i JOIN inbound_load s ON i.inbound_shipment_id = s.ext_shipment_id
