-- Stored state of each settlement group: its newest header.
SELECT group_id AS ext_financial_event_group_id, source_name,
       date_trunc('second', timezone('UTC', fund_transfer_date)) AS fund_transfer_dt,
       fund_transfer_status AS transfer_status, processing_status,
       date_trunc('second', timezone('UTC', group_start)) AS event_start_dt,
       date_trunc('second', timezone('UTC', group_end)) AS event_end_dt,
       trace_id, account_tail, beginning_balance.amount AS beginning_balance,
       original_total.amount AS total, original_total.currency AS currency_code,
       pull_id AS current_pull_id
FROM current_headers
