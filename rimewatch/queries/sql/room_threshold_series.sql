-- uses: qualified_readings
SELECT
    room_id,
    row_number() OVER (PARTITION BY room_id ORDER BY event_time, raw_hash) AS point_number,
    raw_hash, event_time, temperature_c, threshold_min_c, threshold_max_c
FROM qualified_readings
WHERE is_eligible AND room_id IS NOT NULL
