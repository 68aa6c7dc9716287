-- uses: qualified_readings, mart_quality_daily, episodes, mart_batch_traceability, warehouse_data_tests
SELECT
    *,
    raw_event_count > 0 AND fact_event_count = raw_event_count AND quality_mart_row_count > 0
        AS is_complete,
    if(is_complete AND failed_test_count = 0, 'PASSED', 'FAILED') AS quality_gate
FROM (
    SELECT
        (SELECT count(*) FROM sensor_readings) AS raw_event_count,
        (SELECT count(*) FROM qualified_readings) AS fact_event_count,
        (SELECT count(*) FROM mart_quality_daily) AS quality_mart_row_count,
        (SELECT count(*) FROM episodes) AS temperature_excursion_count,
        (SELECT count(*) FROM mart_batch_traceability) AS traced_batch_count,
        (SELECT count(*) FROM warehouse_data_tests WHERE status = 'fail') AS failed_test_count
)
