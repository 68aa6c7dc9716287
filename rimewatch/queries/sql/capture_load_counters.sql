-- uses: decoded_frames
SELECT
    broker_alias,
    count(*) FILTER (is_allowed AND NOT is_copy) AS stored_count,
    count(*) FILTER (is_allowed AND is_copy) AS duplicate_count,
    count(*) FILTER (NOT is_allowed) AS ignored_count
FROM decoded_frames
GROUP BY ALL
