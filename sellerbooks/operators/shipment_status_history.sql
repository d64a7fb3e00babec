-- First and last sighting of each shipment status.
SELECT shipment_id, shipment_status, min(pulled_at) AS first_seen, max(pulled_at) AS last_seen,
       count(DISTINCT pull_id)::BIGINT AS pulls
FROM inbound_feed GROUP BY 1, 2
