-- uses: qualified_readings
SELECT
    raw_hash, machine_id, machine_type, event_time, temperature_c,
    if(temperature_c < -273.15, 'below_absolute_zero', 'far_from_range') AS reject_reason
FROM qualified_readings
WHERE temperature_c < -273.15
    OR (is_eligible AND greatest(threshold_min_c - temperature_c, temperature_c - threshold_max_c) > 50)
