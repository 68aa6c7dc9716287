SELECT *
FROM (
    SELECT
        machine_id,
        machine_locations.machine_id IS NOT NULL AS is_registered,
        room_id,
        last_event_time,
        ((SELECT epoch_us(max(received_at)) FROM sensor_readings) - epoch_us(last_event_time)) / 1e6
            AS silent_seconds
    FROM (SELECT machine_id, max(event_time) AS last_event_time FROM sensor_readings GROUP BY ALL)
    FULL JOIN machine_locations USING (machine_id)
)
WHERE (silent_seconds <= 300) IS NOT TRUE
