-- uses: excursion_readings
SELECT
    first(raw_hash ORDER BY event_time, raw_hash) AS first_raw_hash,
    machine_id,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    count(*) AS reading_count,
    max(temperature_deviation_c) AS maximum_deviation_c,
    last(CASE
        WHEN next_event_time IS NULL THEN 'open'
        WHEN next_event_time > event_time + INTERVAL 300 SECOND THEN 'gap'
        ELSE 'in_range'
    END ORDER BY event_time, raw_hash) AS closed_by
FROM excursion_readings
GROUP BY machine_id, excursion_number
