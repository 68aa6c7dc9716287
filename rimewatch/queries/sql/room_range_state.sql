SELECT
    room_id,
    min(temperature_c) AS observed_min_c,
    last(temperature_c ORDER BY event_time, raw_hash) AS current_c,
    max(temperature_c) AS observed_max_c,
    if(left(room_id, 3) IN ('CR-', 'DK-'), 2, 18)::DECIMAL(7, 3) AS reference_min_c,
    if(left(room_id, 3) IN ('CR-', 'DK-'), 8, 24)::DECIMAL(7, 3) AS reference_max_c,
    if(current_c BETWEEN reference_min_c AND reference_max_c, 'Dans la plage', 'Alerte') AS range_state
FROM sensor_readings
WHERE room_id IS NOT NULL AND temperature_c IS NOT NULL
GROUP BY room_id
