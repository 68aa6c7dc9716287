-- uses: metric_rates
SELECT
    alert_name, site_id, job_name, label_text,
    min(scraped_at) AS fired_at,
    resolved_at,
    max(increase_5m) AS peak_increase,
    severity
FROM (
    SELECT *, min(scraped_at) FILTER (increase_5m <= 0) OVER (
        PARTITION BY site_id, job_name, metric_name, label_text ORDER BY scraped_at DESC
    ) AS resolved_at
    FROM metric_rates
)
JOIN (VALUES
    ('kafka_delivery_errors_total', 'delivery_error', 'critical'),
    ('dlq_messages_total', 'dead_letter_activity', 'warning')
) AS alerts(metric_name, alert_name, severity) USING (metric_name)
WHERE increase_5m > 0
GROUP BY ALL
