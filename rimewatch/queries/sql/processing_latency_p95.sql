-- uses: counter_steps
WITH spread AS (
    SELECT
        site_id, step,
        try_cast(regexp_extract(label_text, '(?:^|,)le="([^"]*)"', 1) AS DOUBLE) AS bound,
        date_trunc('minute', scraped_at) + to_minutes(unnest([1, 2, 3, 4, 5])) AS window_end
    FROM counter_steps
    WHERE metric_name = 'message_processing_seconds_bucket'
), buckets AS (
    SELECT
        site_id, window_end, bound,
        sum(step) AS reached,
        lag(bound) OVER rising AS lower_bound,
        lag(sum(step), 1, 0) OVER rising AS lower_reached,
        max(if(bound = 'inf', sum(step), NULL)) OVER (PARTITION BY site_id, window_end) AS message_count
    FROM spread
    WHERE bound IS NOT NULL
    GROUP BY site_id, window_end, bound
    WINDOW rising AS (PARTITION BY site_id, window_end ORDER BY bound)
)
SELECT
    site_id, window_end, message_count,
    if(bound = 'inf', lower_bound, coalesce(lower_bound, 0) + (bound - coalesce(lower_bound, 0))
        * (0.95 * message_count - lower_reached) / nullif(reached - lower_reached, 0)) AS p95_seconds
FROM buckets
WHERE message_count > 0 AND 20 * reached >= 19 * message_count
QUALIFY bound = min(bound) OVER (PARTITION BY site_id, window_end)
