-- uses: qualified_readings
SELECT
    machine_id,
    count(*) AS point_count,
    regr_slope(temperature_c, days_after_last) AS slope_c_per_day,
    regr_intercept(temperature_c, days_after_last) AS fitted_last_c
FROM (
    SELECT
        machine_id, temperature_c,
        (epoch_us(event_time) - max(epoch_us(event_time)) OVER (PARTITION BY machine_id)) / 864e8
            AS days_after_last
    FROM qualified_readings
    WHERE is_eligible AND temperature_c IS NOT NULL AND NOT is_out
)
GROUP BY machine_id
HAVING count(*) >= 30 AND min(days_after_last) <= -1
