SELECT *, CASE WHEN age_seconds > 7200 THEN 'error' WHEN age_seconds > 1800 THEN 'warn' ELSE 'pass' END AS status
FROM (
    SELECT
        site_id,
        max(loaded_at) AS last_loaded_at,
        (epoch_us(max(max(loaded_at)) OVER ()) - epoch_us(max(loaded_at))) / 1e6 AS age_seconds
    FROM sensor_readings
    GROUP BY site_id
)
