-- uses: excursion_readings
-- The part of each run in one zone, room and batch, with its exact exposure.
SELECT
    machine_id, zone, room_id, batch_id, excursion_number,
    min(event_time) AS started_at,
    max(event_time) AS ended_at,
    (epoch_us(ended_at) - epoch_us(started_at)) / 6e7 AS duration_minutes,
    count(*) AS reading_count,
    if(reading_count > 1, true, max(alarm_code) = 'TEMP_EXCURSION') AS is_confirmed,
    max(temperature_deviation_c) AS deviation_c,
    sum(temperature_deviation_c::DECIMAL(38, 3) * represented_micros) AS degree_micros,
    min(temperature_c) AS coldest_c,
    max(temperature_c) AS warmest_c
FROM excursion_readings
GROUP BY 1, 2, 3, 4, 5
