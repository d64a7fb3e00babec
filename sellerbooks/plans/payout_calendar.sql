-- Transfers per settlement group: received ones, and expected ones two days after the group ends.
SELECT ext_financial_event_group_id AS group_id, source_name,
       CAST(CASE WHEN fund_transfer_dt IS NOT NULL THEN CAST(fund_transfer_dt AS DATE)
                 WHEN event_end_dt IS NOT NULL THEN CAST(event_end_dt AS DATE) + 2
                 ELSE CAST(event_start_dt AS DATE) + 15 END AS DATE) AS transfer_date,
       CASE WHEN transfer_status = 'Succeeded' THEN 'received' ELSE 'expected' END AS state,
       total AS amount, currency_code
FROM settlement_groups_current
