-- uses: readings_with_weather
SELECT
    room_id, machine_type,
    count(*) AS point_count,
    regr_slope(temperature_c, outside_c) AS slope,
    regr_intercept(temperature_c, outside_c) AS intercept_c,
    if(count(DISTINCT temperature_c) > 1, corr(temperature_c, outside_c), NULL) AS correlation
FROM readings_with_weather
WHERE room_id IS NOT NULL AND outside_c IS NOT NULL AND NOT is_out
GROUP BY room_id, machine_type
HAVING count(*) >= 30 AND count(DISTINCT outside_c) > 1
