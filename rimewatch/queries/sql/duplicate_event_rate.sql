-- uses: decoded_frames
SELECT
    broker_alias,
    received_at::DATE AS received_date,
    count(*) AS frame_count,
    count(*) FILTER (is_copy) AS duplicate_count,
    100 * duplicate_count / frame_count AS duplicate_rate_pct,
    duplicate_count = 0 AS meets_target
FROM decoded_frames
GROUP BY 1, 2
