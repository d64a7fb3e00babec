-- One row per shipment: first row's account, name and destination; last row's status.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY shipment_id ORDER BY pulled_at, pull_id) AS a,
            row_number() OVER (PARTITION BY shipment_id ORDER BY pulled_at DESC, pull_id DESC) AS z
  FROM inbound_feed
)
SELECT f.shipment_id AS ext_shipment_id, f.source_name, l.shipment_status AS condition_name,
       f.shipment_name AS ext_shipment_name, f.destination
FROM r f JOIN r l ON f.shipment_id = l.shipment_id AND f.a = 1 AND l.z = 1
