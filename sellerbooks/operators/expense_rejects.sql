-- Hand-entered expenses the expense load rejects, with the first failing rule.
SELECT * FROM (
  SELECT entry_id, entered_at, source_name, expense_datetime, type, description, total,
    CASE
      WHEN source_name IS NULL THEN 'missing source_name'
      WHEN total IS NULL THEN 'missing total'
      WHEN NOT coalesce(regexp_full_match(expense_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                        AND try_strptime(expense_datetime, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)
        THEN 'expense_datetime is not YYYY-MM-DD HH:MM:SS'
      WHEN lower(rtrim(type)) = 'salary' AND total < -4000 THEN 'salary below -4000.00'
    END AS reason
  FROM expense_entries
) WHERE reason IS NOT NULL
