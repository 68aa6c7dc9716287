SELECT
    site_id,
    max(current_c) FILTER (room_id LIKE 'CR-%') AS cr_c,
    max(current_c) FILTER (room_id LIKE 'DK-%') AS dk_c,
    max(current_c) FILTER (room_id LIKE 'FZ-%') AS fz_c,
    max(current_c) FILTER (room_id LIKE 'LB-%') AS lb_c,
    max(current_c) FILTER (room_id LIKE 'PR-%') AS pr_c,
    max(current_c) FILTER (room_id LIKE 'UT-%') AS ut_c
FROM (
    SELECT site_id, room_id, last(temperature_c ORDER BY event_time, raw_hash) AS current_c
    FROM sensor_readings
    WHERE site_id IS NOT NULL AND room_id IS NOT NULL AND temperature_c IS NOT NULL
    GROUP BY ALL
)
GROUP BY site_id
