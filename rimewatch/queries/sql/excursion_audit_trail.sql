-- uses: excursion_readings
SELECT
    raw_hash, source_event_id, machine_id, room_id, batch_id, product_code, event_time,
    previous_event_time, next_event_time, starts_excursion, excursion_number,
    temperature_deviation_c, represented_micros / 6e7 AS represented_minutes
FROM excursion_readings
LEFT JOIN batches USING (batch_id)
