-- Vendor SKU and case pack size from the last six-field catalog line of each SKU with a whole-number pack.
WITH cleaned AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), '^"', ''),
                        '"$', '') AS body
  FROM catalog_lines
), split AS (
  SELECT file_name, line_no,
         string_split(regexp_replace(regexp_replace(body, ',,', ',"",', 'g'), ',,', ',"",', 'g'), '","') AS f
  FROM cleaned
), six AS (
  SELECT file_name, line_no, f FROM split
  WHERE lower(f[1]) <> 'sku' AND len(f) = 6 AND regexp_full_match(f[6], '[0-9]+')
)
SELECT sku, vendor_sku, pack_size FROM (
  SELECT f[1] AS sku, f[5] AS vendor_sku, TRY_CAST(f[6] AS BIGINT) AS pack_size,
         row_number() OVER (PARTITION BY f[1] ORDER BY file_name DESC, line_no DESC) AS rn
  FROM six
) WHERE rn = 1 AND pack_size IS NOT NULL
