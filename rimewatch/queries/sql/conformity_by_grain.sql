-- uses: qualified_readings
SELECT
    CASE WHEN grouping(batch_id) = 0 THEN 'batch' WHEN grouping(room_id) = 0 THEN 'room'
        ELSE 'site' END AS grain,
    coalesce(batch_id, room_id, site_id) AS grain_value,
    count(*) AS eligible_reading_count,
    count(*) FILTER (NOT is_out) AS compliant_reading_count,
    (20000 * compliant_reading_count + count(*)) // (2 * count(*)) / 100 AS compliance_rate_pct,
    max(temperature_deviation_c) AS maximum_deviation_c
FROM qualified_readings
WHERE is_eligible
GROUP BY GROUPING SETS (batch_id, room_id, site_id)
