-- uses: qualified_readings
SELECT
    machine_id, machine_type, observation_date,
    count(*) AS received_count,
    (2 * (epoch_us(max(event_time)) - epoch_us(min(event_time)))
        + expected_interval_seconds * 1000000::BIGINT)
        // (expected_interval_seconds * 2000000::BIGINT) + 1 AS expected_count,
    100 * received_count / expected_count AS coverage_pct,
    100 * received_count >= 99 * expected_count AS meets_target
FROM qualified_readings
WHERE expected_interval_seconds > 0
GROUP BY machine_id, machine_type, observation_date, expected_interval_seconds
