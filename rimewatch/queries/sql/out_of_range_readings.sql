-- uses: qualified_readings
SELECT
    raw_hash,
    row_number() OVER (ORDER BY event_time DESC, raw_hash DESC) AS list_position,
    event_time, room_id, machine_id, batch_id, temperature_c, temperature_status,
    temperature_deviation_c, alarm_code
FROM qualified_readings
WHERE is_out
