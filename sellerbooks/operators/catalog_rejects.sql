-- Catalog lines with other than 4 or 6 fields (headers excepted), with the reason.
WITH cleaned AS (
  SELECT file_name, line_no, line,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), '^"', ''),
                        '"$', '') AS body
  FROM catalog_lines
), split AS (
  SELECT file_name, line_no, line,
         string_split(regexp_replace(regexp_replace(body, ',,', ',"",', 'g'), ',,', ',"",', 'g'), '","') AS f
  FROM cleaned
)
SELECT file_name, line_no, line, 'expected 4 or 6 fields, found ' || len(f) AS reason
FROM split WHERE lower(f[1]) IS DISTINCT FROM 'sku' AND len(f) NOT IN (4, 6)
