-- Days whose end-of-day (UTC) stock version has no sellable units, counted day by day.
WITH span AS (
  SELECT min(CAST(timezone('UTC', pulled_at) AS DATE)) AS d0, max(CAST(timezone('UTC', pulled_at) AS DATE)) AS d1
  FROM supply_reports
), days AS (
  SELECT CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS d FROM span
), hits AS (
  SELECT v.source_name, v.sku, days.d
  FROM inventory_change_history v JOIN days
    ON timezone('UTC', v.valid_from) <= days.d + INTERVAL '23:59:59'
   AND (v.valid_to IS NULL OR days.d + INTERVAL '23:59:59' < timezone('UTC', v.valid_to))
  WHERE v.quantity_instock = 0
)
SELECT source_name, sku, count(*)::BIGINT AS out_days, min(d) AS first_out_day FROM hits GROUP BY 1, 2
