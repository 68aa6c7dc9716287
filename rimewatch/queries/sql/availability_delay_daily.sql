SELECT
    site_id, received_at::DATE AS received_date,
    max(received_at) AS last_received_at,
    max(loaded_at) AS available_at,
    (epoch_us(available_at) - epoch_us(last_received_at)) / 6e7 AS freshness_minutes,
    freshness_minutes <= 15 AS meets_target,
    count(*) FILTER (loaded_at > received_at + INTERVAL 15 MINUTE) AS slow_reading_count
FROM sensor_readings
GROUP BY 1, 2
