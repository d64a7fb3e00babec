-- Accepted expense entries: valid, not an over-limit salary, first of each (time, type, description).
WITH ok AS (
  SELECT * FROM expense_entries
  WHERE source_name IS NOT NULL AND total IS NOT NULL
    AND regexp_full_match(expense_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(expense_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL
    AND NOT (coalesce(lower(rtrim(type)) = 'salary', false) AND total < -4000)
)
SELECT entry_id, source_name, strptime(expense_datetime, '%Y-%m-%d %H:%M:%S') AS expense_datetime,
       type, description, total
FROM (
  SELECT *, row_number() OVER (PARTITION BY expense_datetime, type, description
                               ORDER BY entered_at, entry_id) AS rn
  FROM ok
) WHERE rn = 1
