-- Cost-file lines rejected for their fields, amount or date, or for an SKU missing from the catalog.
WITH parsed AS (
  SELECT file_name, line_no, line, regexp_replace(regexp_replace(line, '\r$', ''), ',+$', '') AS body
  FROM cost_lines
), f AS (
  SELECT *, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, ',') END AS f FROM parsed
), checked AS (
  SELECT file_name, line_no, line, f[1] AS sku,
    CASE
      WHEN len(f) NOT IN (2, 3) THEN 'expected 2 or 3 fields, found ' || len(f)
      WHEN NOT regexp_full_match(f[2], '[0-9]+(\.[0-9]{1,2})?') THEN 'cost is not a decimal amount'
      WHEN len(f) = 3 AND NOT (regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                               AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL) THEN 'start date is not YYYY-MM-DD'
      WHEN f[1] NOT IN (SELECT sku FROM sku_catalog_load) THEN 'SKU is not in the catalog'
    END AS reason
  FROM f WHERE lower(f[1]) IS DISTINCT FROM 'sku'
)
SELECT file_name, line_no, line, reason FROM checked WHERE reason IS NOT NULL
