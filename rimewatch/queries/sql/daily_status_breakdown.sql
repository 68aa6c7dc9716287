-- uses: qualified_readings
SELECT
    observation_date, zone, room_id,
    strftime(observation_date, '%d/%m/%Y') || ' | ' || room_id AS scope_label,
    (20000 * count_if(is_cold) + count(*)) // (2 * count(*)) / 100 AS too_cold_pct,
    (20000 * count_if(is_hot) + count(*)) // (2 * count(*)) / 100 AS too_hot_pct,
    (20000 * count_if(NOT is_out) + count(*)) // (2 * count(*)) / 100 AS compliant_pct
FROM qualified_readings
WHERE is_eligible
GROUP BY 1, 2, 3
