SELECT
    site_id,
    regexp_extract_all(label_text, '(?:^|,)component="([^"]*)"', 1)[1] AS component,
    round(epoch_us(max(latest)) / 1e6 - max(sample_value), 3) AS age_seconds,
    round(max(epoch_us(scraped_at) / 1e6 - sample_value), 3) AS worst_age_seconds,
    age_seconds > 120 AS is_stale
FROM (SELECT *, max(scraped_at) OVER () AS latest FROM metric_samples)
WHERE metric_name = 'last_event_timestamp_seconds' AND isfinite(sample_value)
GROUP BY 1, 2
