-- uses: decoded_frames
SELECT
    broker_alias,
    date_trunc('hour', received_at) AS hour_start,
    count(*) AS received_count,
    count(*) FILTER (is_published) AS published_count,
    count(*) - count(document) AS invalid_json_count,
    count(document) - published_count AS missing_field_count,
    100 * (received_count - published_count) / received_count AS reject_rate_pct,
    max(received_at) FILTER (is_published) AS last_published_at
FROM (
    SELECT *, json_keys(document) @> ['timestamp', 'machine_id', 'machine_type'] AS is_published
    FROM decoded_frames
    WHERE starts_with(topic, 'plant/production/')
)
GROUP BY 1, 2
