-- uses: counter_steps
SELECT
    site_id, job_name, metric_name, label_text, scraped_at,
    sum(step) OVER (series RANGE 59999999 PRECEDING) / 60 AS rate_1m,
    sum(step) OVER (series RANGE 299999999 PRECEDING) AS increase_5m
FROM counter_steps
WHERE ends_with(metric_name, '_total')
WINDOW series AS (PARTITION BY site_id, job_name, metric_name, label_text ORDER BY epoch_us(scraped_at))
