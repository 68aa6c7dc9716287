-- uses: qualified_readings
SELECT
    raw_hash, source_event_id, event_time, received_at, loaded_at, topic, machine_id, machine_type,
    measurement_context, supplier, site_id, zone, room_id, batch_id, temperature_c, humidity_pct,
    pressure_bar, vibration_mm_s, motor_current_a, rpm, cycle_count, state, alarm_code,
    threshold_min_c, threshold_max_c, is_eligible AS temperature_rule_eligible, temperature_status,
    temperature_deviation_c, ingestion_delay_seconds
FROM qualified_readings
