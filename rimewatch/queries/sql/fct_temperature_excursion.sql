-- uses: episodes
SELECT
    machine_id, zone, room_id, batch_id, excursion_number,
    started_at AS excursion_started_at,
    ended_at AS excursion_ended_at,
    duration_minutes AS observed_duration_minutes,
    reading_count,
    is_confirmed,
    deviation_c AS maximum_deviation_c,
    degree_micros / 6e7 AS excursion_degree_minutes,
    coldest_c AS minimum_temperature_c,
    warmest_c AS maximum_temperature_c
FROM episodes
