WITH evaluations AS (
    SELECT
        alert_name, severity, hold_seconds, site_id, job_name, scraped_at,
        bool_or(CASE alert_name
            WHEN 'component_down' THEN sample_value = 0 AND job_name IN ('bridge', 'consumer')
            WHEN 'no_recent_event'
                THEN round(epoch_us(scraped_at) / 1e6 - sample_value, 3) > 120 AND job_name = 'bridge'
            ELSE sample_value > 100
        END) AS holds
    FROM metric_samples
    JOIN (VALUES
        ('up', 'component_down', 'critical', 60),
        ('last_event_timestamp_seconds', 'no_recent_event', 'warning', 60),
        ('kafka_consumer_lag', 'consumer_lag_high', 'warning', 120)
    ) AS alerts(metric_name, alert_name, severity, hold_seconds) USING (metric_name)
    WHERE isfinite(sample_value)
    GROUP BY ALL
), ended AS (
    -- The evaluations of one stretch share the time of the next evaluation that does not hold.
    SELECT *, min(scraped_at) FILTER (NOT holds)
        OVER (PARTITION BY alert_name, site_id, job_name ORDER BY scraped_at DESC) AS resolved_at
    FROM evaluations
), pending AS (
    SELECT *, min(scraped_at) OVER (PARTITION BY alert_name, site_id, job_name, resolved_at) AS pending_since
    FROM ended
    WHERE holds
)
SELECT alert_name, site_id, job_name, pending_since, min(scraped_at) AS fired_at, resolved_at, severity
FROM pending
WHERE scraped_at >= pending_since + to_seconds(hold_seconds)
GROUP BY ALL
