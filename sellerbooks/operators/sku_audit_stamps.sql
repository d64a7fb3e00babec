-- Creation and latest-change stamps of each SKU over catalog files applied line by line.
WITH cleaned AS (
  SELECT file_name, line_no,
         CAST(CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS TIMESTAMP) AS load_ts,
         regexp_replace(regexp_replace(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), '^"', ''),
                        '"$', '') AS body
  FROM catalog_lines
), split AS (
  SELECT file_name, line_no, load_ts,
         string_split(regexp_replace(regexp_replace(body, ',,', ',"",', 'g'), ',,', ',"",', 'g'), '","') AS f
  FROM cleaned
), valid AS (
  SELECT file_name, line_no, load_ts, f[1] AS sku, f[2] AS v, f[3] AS t, f[4] AS d FROM split
  WHERE lower(f[1]) <> 'sku' AND len(f) IN (4, 6)
), seq AS (
  SELECT *, lag(v) OVER k AS pv, lag(t) OVER k AS pt, lag(d) OVER k AS pd, row_number() OVER k AS n
  FROM valid WINDOW k AS (PARTITION BY sku ORDER BY file_name, line_no)
)
SELECT sku, 'loader' AS creation_user, min(CASE WHEN n = 1 THEN load_ts END) AS creation_date,
       'loader' AS latest_user,
       coalesce(arg_max(load_ts, n) FILTER (n > 1 AND (v IS DISTINCT FROM pv OR t IS DISTINCT FROM pt
                                                        OR d IS DISTINCT FROM pd)),
                min(CASE WHEN n = 1 THEN load_ts END)) AS latest_update
FROM seq GROUP BY sku
