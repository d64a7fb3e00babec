-- Days from first sighting to first CLOSED sighting, per destination and closing month.
WITH s AS (
  SELECT shipment_id, min(pulled_at) AS first_seen,
         min(CASE WHEN shipment_status = 'CLOSED' THEN pulled_at END) AS closed_at,
         arg_min(destination, (pulled_at, pull_id)) AS destination
  FROM inbound_feed GROUP BY shipment_id
)
SELECT destination, strftime(timezone('UTC', closed_at), '%Y-%m') AS month, count(*)::BIGINT AS shipments,
       avg(epoch(closed_at) - epoch(first_seen)) / 86400.0 AS avg_lead_days,
       max(epoch(closed_at) - epoch(first_seen)) / 86400.0 AS max_lead_days
FROM s WHERE closed_at IS NOT NULL GROUP BY 1, 2
