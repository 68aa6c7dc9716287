-- uses: journal_payloads
SELECT
    machine_id, machine_type, measurement_context,
    count(*) AS event_count,
    min(temperature_c) AS temperature_min_c,
    median(temperature_c) AS temperature_median_c,
    max(temperature_c) AS temperature_max_c,
    min(received_at_utc) AS first_event,
    max(received_at_utc) AS last_event
FROM journal_payloads
LEFT JOIN measurement_rules USING (machine_type)
GROUP BY ALL
