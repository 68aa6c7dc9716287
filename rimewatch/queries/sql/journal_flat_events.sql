-- uses: journal_payloads
SELECT
    id, received_at_utc, event_time, machine_id, machine_type, site_id, payload ->> 'zone' AS zone,
    room_id, state, supplier, alarm_code, temperature_c,
    (epoch_us(received_at_utc) - epoch_us(event_time)) / 1e6 AS ingestion_delay_seconds
FROM journal_payloads
