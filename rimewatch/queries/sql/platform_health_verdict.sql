WITH latest AS (
    SELECT site_id, job_name, metric_name, label_text, arg_max(sample_value, scraped_at) AS value
    FROM metric_samples
    WHERE isfinite(sample_value)
    GROUP BY ALL
), sites AS (
    SELECT
        site_id,
        count(DISTINCT job_name) FILTER (is_target) = 3 AND count(*) FILTER (is_target AND value <> 1) = 0
            AS all_targets_up,
        max(value) FILTER (metric_name = 'kafka_consumer_lag') AS consumer_lag_max,
        (consumer_lag_max < 100) IS TRUE AS lag_under_100,
        sum(value) FILTER (metric_name = 'mqtt_messages_received_total') AS received_total,
        sum(value) FILTER (metric_name = 'kafka_messages_published_total') AS published_total,
        sum(value) FILTER (metric_name = 'rows_inserted_total') AS inserted_total
    FROM (
        SELECT *, metric_name = 'up' AND job_name IN ('monitor', 'bridge', 'consumer') AS is_target
        FROM latest
    )
    GROUP BY site_id
)
SELECT
    *,
    (SELECT count(*) FROM sensor_readings WHERE site_id = sites.site_id) AS raw_event_count,
    if(all_targets_up AND lag_under_100, 'PASSED', 'FAILED') AS status
FROM sites
