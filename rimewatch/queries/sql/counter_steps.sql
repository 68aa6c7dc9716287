-- Each distinct finite sample with its growth since the series' previous one; a fall is a restart.
SELECT
    *,
    CASE
        WHEN sample_value >= lag(sample_value) OVER series
            THEN sample_value - lag(sample_value) OVER series
        WHEN sample_value < lag(sample_value) OVER series THEN sample_value
        ELSE 0
    END AS step
FROM (SELECT DISTINCT * FROM metric_samples WHERE isfinite(sample_value))
WINDOW series AS (PARTITION BY site_id, job_name, metric_name, label_text ORDER BY scraped_at)
