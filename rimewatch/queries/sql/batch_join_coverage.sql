-- uses: qualified_readings
SELECT
    site_id, observation_date,
    count(*) AS required_count,
    count(product_code) FILTER (batch_id <> '') AS matched_count,
    count(*) FILTER (coalesce(batch_id, '') = '') AS missing_count,
    required_count - matched_count - missing_count AS unknown_count,
    100 * matched_count / required_count AS coverage_pct,
    100 * matched_count >= 99 * required_count AS meets_target
FROM qualified_readings
LEFT JOIN batches USING (batch_id)
WHERE is_eligible
GROUP BY site_id, observation_date
