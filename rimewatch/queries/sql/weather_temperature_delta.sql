-- uses: readings_with_weather
SELECT
    site_id, zone,
    date_trunc('hour', event_time) AS hour_start,
    count(*) AS reading_count,
    count(outside_c) AS matched_count,
    avg(temperature_c) FILTER (outside_c IS NOT NULL) AS average_inside_c,
    avg(outside_c) AS average_outside_c,
    avg(outside_c - temperature_c) AS average_delta_c
FROM readings_with_weather
GROUP BY ALL
