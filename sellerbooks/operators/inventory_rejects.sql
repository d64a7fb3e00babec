-- Winning supply rows of a pull held back because a quantity is missing.
SELECT source_name, sku, pull_id, pulled_at, page_no, pos, asin, in_stock_qty AS quantity_instock,
       total_qty AS quantity_total, instock_date FROM (
  SELECT source_name, seller_sku AS sku, pull_id, pulled_at, page_no, pos, asin, in_stock_qty, total_qty,
         CASE WHEN earliest_availability.timepoint_type = 'DateTime'
              THEN CAST(timezone('UTC', earliest_availability.date_time) AS DATE)
              ELSE CAST(timezone('UTC', pulled_at) AS DATE) END AS instock_date,
         row_number() OVER (PARTITION BY source_name, seller_sku, pull_id ORDER BY page_no DESC, pos DESC) AS rn
  FROM supply_reports
) WHERE rn = 1 AND (in_stock_qty IS NULL OR total_qty IS NULL)
