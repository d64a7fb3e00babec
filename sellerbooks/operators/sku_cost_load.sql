-- Cost versions after replaying each SKU's cost changes file by file (recursive replay).
WITH RECURSIVE parsed AS (
  SELECT file_name, line_no, string_split(regexp_replace(regexp_replace(line, '\r$', ''), ',+$', ''), ',') AS f,
         TRY_CAST(regexp_extract(file_name, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS load_date
  FROM cost_lines
), valid AS (
  SELECT file_name, line_no, f[1] AS sku, CAST(f[2] AS DECIMAL(13,2)) AS cost,
         coalesce(CAST(try_strptime(f[3], '%Y-%m-%d') AS DATE), load_date) AS d
  FROM parsed
  WHERE len(f) IN (2, 3) AND f[1] <> '' AND lower(f[1]) <> 'sku'
    AND regexp_full_match(f[2], '[0-9]+(\.[0-9]{1,2})?')
    AND (len(f) = 2 OR (regexp_full_match(f[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                        AND try_strptime(f[3], '%Y-%m-%d') IS NOT NULL))
    AND f[1] IN (SELECT sku FROM sku_catalog_load)
), changes AS (
  SELECT sku, cost, d, row_number() OVER (PARTITION BY sku ORDER BY file_name) AS k FROM (
    SELECT *, row_number() OVER (PARTITION BY sku, file_name ORDER BY line_no DESC) AS rn FROM valid
  ) WHERE rn = 1
), replay(sku, k, versions) AS (
  SELECT sku, 1, [{'cost': cost, 'start_date': DATE '1970-01-01', 'end_date': NULL::DATE}]
  FROM changes WHERE k = 1
  UNION ALL
  SELECT r.sku, c.k,
         CASE WHEN len(list_filter(r.versions, lambda v: v.end_date IS NULL)) > 0 THEN
           list_append(
             list_transform(list_filter(r.versions, lambda v: v.start_date < c.d),
                            lambda v: {'cost': v.cost, 'start_date': v.start_date,
                                       'end_date': CASE WHEN v.end_date IS NULL OR v.end_date >= c.d
                                                        THEN c.d - 1 ELSE v.end_date END}),
             {'cost': c.cost, 'start_date': c.d, 'end_date': NULL::DATE})
         ELSE list_append(r.versions, {'cost': c.cost, 'start_date': DATE '1970-01-01', 'end_date': NULL::DATE})
         END
  FROM replay r JOIN changes c ON c.sku = r.sku AND c.k = r.k + 1
), final AS (
  SELECT sku, versions FROM (
    SELECT *, row_number() OVER (PARTITION BY sku ORDER BY k DESC) AS rn FROM replay
  ) WHERE rn = 1
)
SELECT sku, v.cost::DECIMAL(13,2) AS cost, v.start_date AS start_date, v.end_date AS end_date
FROM (SELECT sku, unnest(versions) AS v FROM final)
