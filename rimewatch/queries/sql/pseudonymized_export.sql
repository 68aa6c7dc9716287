SELECT
    raw_hash, event_time,
    left(sha256(site_id || 'qualification'), 16) AS site_token,
    left(sha256(room_id || 'qualification'), 16) AS room_token,
    left(sha256(batch_id || 'qualification'), 16) AS batch_token,
    machine_id, machine_type, zone, temperature_c, state, alarm_code
FROM sensor_readings
