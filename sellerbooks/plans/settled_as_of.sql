-- Local time of the newest settlement header pull.
SELECT max(timezone('UTC', pulled_at)) AS now_ts FROM event_groups
