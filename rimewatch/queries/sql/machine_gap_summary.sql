-- uses: journal_payloads, machine_event_gaps
SELECT
    machine_id,
    count(*) AS event_count,
    median(gap_seconds) AS median_gap_seconds,
    max(gap_seconds) AS max_gap_seconds
FROM journal_payloads
LEFT JOIN machine_event_gaps USING (id, machine_id)
WHERE machine_id IS NOT NULL
GROUP BY machine_id
