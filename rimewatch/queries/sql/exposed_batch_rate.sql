-- uses: qualified_readings, episodes
WITH monitored AS (
    SELECT DISTINCT date_trunc('week', event_time)::DATE AS week_start, batch_id
    FROM qualified_readings
    WHERE is_eligible
), exposed AS (
    SELECT DISTINCT date_trunc('week', started_at)::DATE AS week_start, batch_id, is_confirmed
    FROM episodes
    WHERE is_confirmed
)
SELECT
    week_start, product_family,
    count(*) AS monitored_batch_count,
    count(is_confirmed) AS exposed_batch_count,
    100 * count(is_confirmed) / count(*) AS exposed_batch_rate_pct
FROM monitored
JOIN batches USING (batch_id)
LEFT JOIN products USING (product_code)
LEFT JOIN exposed USING (week_start, batch_id)
GROUP BY ALL
