-- Changes between two stock counts, each explained by the movements from one to the other.
WITH counts AS (
  SELECT source_name, sku, report_date, coalesce(sum(quantity), 0) AS units
  FROM (SELECT DISTINCT * FROM stock_reports) GROUP BY ALL
), spans AS (
  SELECT a.source_name, a.sku, a.report_date AS from_date, b.report_date AS to_date, a.units AS opening, b.units AS closing
  FROM counts a JOIN counts b ON a.source_name = b.source_name AND a.sku = b.sku AND b.report_date =
    (SELECT min(report_date) FROM counts c WHERE c.source_name = a.source_name AND c.sku = a.sku AND c.report_date > a.report_date)
), seen AS (
  SELECT f.shipment_id, s.source_name, pulled_at, pull_id, n, items[n] AS it
  FROM (SELECT *, unnest(generate_series(1, len(items))) AS n FROM inbound_feed) f
  JOIN inbound_load s ON s.ext_shipment_id = f.shipment_id
), received_at AS (
  SELECT source_name, sku, day, sum(coalesce(q.received, 0)) AS units FROM (
    SELECT c.source_name, c.sku, c.report_date AS day, shipment_id,
           max_by({'received': it.quantity_received}, (pulled_at, pull_id, n)) AS q
    FROM counts c JOIN seen ON seen.source_name = c.source_name AND it.seller_sku = c.sku AND pulled_at < c.report_date
    GROUP BY ALL) GROUP BY ALL
), lines AS (
  SELECT l.*, h.source_name FROM ledger_lines l JOIN current_headers h USING (group_id)
), sent AS (
  SELECT * FROM lines WHERE event_type = 'Order' AND fba_fees <> 0
), moves AS (
  SELECT source_name, sku, posted_date AS moved_at, quantity AS sold, 0 AS returned, 0 AS adjusted FROM sent
  UNION ALL
  SELECT source_name, sku, posted_date, 0, quantity, 0 FROM lines
  WHERE list_kind = 'RefundEventList' AND (source_order_id, sku) IN (SELECT (source_order_id, sku) FROM sent)
  UNION ALL
  SELECT source_name, seller_sku, adjusted_at, 0, 0, quantity FROM (SELECT DISTINCT ON (adjustment_id) * FROM stock_adjustments)
), moved AS (
  SELECT s.source_name, s.sku, from_date, sum(sold) AS sold, sum(returned) AS returned, sum(adjusted) AS adjusted
  FROM spans s JOIN moves m ON m.source_name = s.source_name AND m.sku = s.sku AND moved_at >= from_date AND moved_at < to_date GROUP BY ALL
), explained AS (
  SELECT s.*, coalesce(r2.units, 0) - coalesce(r1.units, 0) AS received, coalesce(sold, 0) AS sold,
         coalesce(returned, 0) AS returned, coalesce(adjusted, 0) AS adjusted
  FROM spans s LEFT JOIN moved USING (source_name, sku, from_date)
  LEFT JOIN received_at r1 ON r1.source_name = s.source_name AND r1.sku = s.sku AND r1.day = from_date
  LEFT JOIN received_at r2 ON r2.source_name = s.source_name AND r2.sku = s.sku AND r2.day = to_date
)
SELECT source_name, sku, from_date, to_date, CAST(opening AS BIGINT) AS opening_units, CAST(received AS BIGINT) AS received_units,
       CAST(sold AS BIGINT) AS sold_units, CAST(returned AS BIGINT) AS returned_units, CAST(adjusted AS BIGINT) AS adjusted_units,
       CAST(closing AS BIGINT) AS closing_units,
       CAST(closing - opening - received + sold - returned - adjusted AS BIGINT) AS unexplained_units
FROM explained
