-- uses: payload_summary_lines
SELECT
    id, received_at_utc, broker, topic, classification, machine_id,
    strlen(payload_json)::INT AS payload_bytes, summary
FROM capture_journal
JOIN payload_summary_lines USING (id)
ORDER BY id DESC
LIMIT 8
