-- SKU table: the last valid catalog line of each SKU (4 or 6 fields, headers skipped).
WITH cleaned AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), '^"', ''),
                        '"$', '') AS body
  FROM catalog_lines
), split AS (
  -- Two passes of ",," -> ,"", leave no adjacent commas.
  SELECT file_name, line_no,
         string_split(regexp_replace(regexp_replace(body, ',,', ',"",', 'g'), ',,', ',"",', 'g'), '","') AS f
  FROM cleaned
), valid AS (
  SELECT file_name, line_no, f, len(f) AS n FROM split
  WHERE lower(f[1]) <> 'sku' AND len(f) IN (4, 6)
)
SELECT sku, vendor_name, title, description FROM (
  SELECT f[1] AS sku, f[2] AS vendor_name, f[3] AS title, f[4] AS description,
         row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS rn
  FROM valid
) WHERE rn = 1
