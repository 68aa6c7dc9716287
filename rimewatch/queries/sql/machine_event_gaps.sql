-- uses: journal_payloads
SELECT
    id, machine_id, event_time,
    (epoch_us(event_time)
        - lag(epoch_us(event_time)) OVER (PARTITION BY machine_id ORDER BY event_time, id)) / 1e6
        AS gap_seconds
FROM journal_payloads
WHERE machine_id IS NOT NULL AND event_time IS NOT NULL
