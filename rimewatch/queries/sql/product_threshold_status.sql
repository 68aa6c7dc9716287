SELECT
    raw_hash, event_time, machine_id AS sensor_id, batch_id, product_code, temperature_c,
    temp_min_c, temp_max_c,
    if(temperature_c < temp_min_c, 'TOO_COLD', if(temperature_c > temp_max_c, 'TOO_HOT', 'OK'))
        AS temperature_status
FROM sensor_readings
JOIN batches USING (batch_id)
JOIN products USING (product_code)
