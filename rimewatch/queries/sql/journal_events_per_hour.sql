SELECT date_trunc('hour', received_at_utc) AS hour_start, count(*) AS event_count
FROM capture_journal
GROUP BY ALL
