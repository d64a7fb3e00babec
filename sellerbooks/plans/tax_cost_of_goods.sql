-- Opening stock plus purchases less closing stock, per tax year and SKU, at cost.
WITH stock AS (
  SELECT source_name, sku, report_date, coalesce(quantity, 0) AS units FROM (SELECT DISTINCT * FROM stock_reports)
), years AS (
  SELECT DISTINCT year(report_date) AS y FROM stock_reports
), latest AS (
  SELECT d.day, source_name, max(report_date) AS report_date
  FROM (SELECT make_date(y, 1, 1) AS day FROM years UNION SELECT make_date(y + 1, 1, 1) FROM years) d
  JOIN stock ON report_date <= d.day GROUP BY ALL
), january AS (
  SELECT day, sku, sum(units) AS units FROM stock JOIN latest USING (source_name, report_date) GROUP BY ALL
), seen AS (
  SELECT shipment_id, i.seller_sku AS sku, CAST(min(pulled_at) AS DATE) AS day
  FROM (SELECT *, unnest(items) AS i FROM inbound_feed) WHERE i.quantity_received > 0 GROUP BY ALL
), parts AS (
  SELECT y, sku, day, units AS opening, 0 AS purchased, 0 AS closing FROM years JOIN january ON day = make_date(y, 1, 1)
  UNION ALL SELECT y, sku, day, 0, 0, units FROM years JOIN january ON day = make_date(y + 1, 1, 1)
  UNION ALL SELECT y, i.sku, day, 0, quantity_received, 0
  FROM inbound_items i JOIN seen ON seen.shipment_id = i.inbound_shipment_id AND seen.sku = i.sku JOIN years ON y = year(day)
  WHERE quantity_received > 0
), totals AS (
  SELECT y, p.sku, sum(opening) AS o, sum(purchased) AS p, sum(closing) AS c,
         sum(opening * coalesce(cost, 0)) AS ov, sum(purchased * coalesce(cost, 0)) AS pv, sum(closing * coalesce(cost, 0)) AS cv
  FROM parts p LEFT JOIN sku_cost_load v ON v.sku = p.sku AND day >= start_date AND (end_date IS NULL OR day <= end_date)
  GROUP BY ALL
)
SELECT CAST(y AS INT) AS tax_year, t.sku, CAST(o AS BIGINT) AS opening_units, CAST(p AS BIGINT) AS purchased_units,
       CAST(c AS BIGINT) AS closing_units,
       CASE WHEN k.sku IS NOT NULL THEN ov END AS opening_value, CASE WHEN k.sku IS NOT NULL THEN pv END AS purchased_value,
       CASE WHEN k.sku IS NOT NULL THEN cv END AS closing_value, CASE WHEN k.sku IS NOT NULL THEN ov + pv - cv END AS cost_of_goods
FROM totals t LEFT JOIN (SELECT DISTINCT sku FROM sku_cost_load) k ON k.sku = t.sku
WHERE o <> 0 OR p <> 0 OR c <> 0
