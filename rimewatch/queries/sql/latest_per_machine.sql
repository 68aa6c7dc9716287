SELECT
    machine_id, raw_hash, event_time, room_id, batch_id, temperature_c, state, alarm_code,
    CASE
        WHEN state = 'ALARM' OR alarm_code <> '' THEN 'alarm'
        WHEN machine_type IN ('hvac_cold_room', 'sensor') AND temperature_c NOT BETWEEN 2 AND 8
            THEN 'warning'
        WHEN state = 'IDLE' THEN 'idle'
        ELSE 'normal'
    END AS status,
    count(*) OVER (PARTITION BY machine_id) AS reading_count
FROM sensor_readings
QUALIFY row_number() OVER (PARTITION BY machine_id ORDER BY event_time DESC, raw_hash DESC) = 1
