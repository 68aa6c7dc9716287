SELECT
    site_id,
    row_number() OVER (PARTITION BY site_id ORDER BY event_time DESC, raw_hash DESC)::INT
        AS recency_rank,
    raw_hash, event_time, machine_id, zone, room_id, temperature_c, state,
    coalesce(alarm_code, '-') AS alarm
FROM (SELECT *, max(received_at) OVER () AS latest FROM sensor_readings)
WHERE event_time BETWEEN latest - INTERVAL 30 MINUTE AND latest
QUALIFY recency_rank <= 12
