-- uses: qualified_readings
SELECT
    nullif(count(*), 0) AS eligible_reading_count,
    sum(is_out::INT)::BIGINT AS out_of_range_count,
    (20000 * (eligible_reading_count - out_of_range_count) + eligible_reading_count)
        // (2 * eligible_reading_count) / 100 AS compliance_pct
FROM qualified_readings
WHERE is_eligible
