SELECT raw_hash, site_id, room_id, event_time, temperature_c
FROM (SELECT *, max(received_at) OVER () AS latest FROM sensor_readings)
WHERE event_time BETWEEN latest - INTERVAL 30 MINUTE AND latest AND temperature_c IS NOT NULL
