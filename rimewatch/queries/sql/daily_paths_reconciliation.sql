-- uses: daily_metrics_job, mart_quality_daily
SELECT
    observation_date, zone, room_id,
    sum(eligible_reading_count) FILTER (is_lake)::BIGINT AS lake_eligible,
    sum(compliant_reading_count) FILTER (is_lake)::BIGINT AS lake_compliant,
    sum(eligible_reading_count) FILTER (NOT is_lake)::BIGINT AS mart_eligible,
    sum(compliant_reading_count) FILTER (NOT is_lake)::BIGINT AS mart_compliant,
    CASE
        WHEN mart_eligible IS NULL THEN 'lake_only'
        WHEN lake_eligible IS NULL THEN 'mart_only'
        WHEN lake_eligible = mart_eligible AND lake_compliant = mart_compliant THEN 'equal'
        ELSE 'different'
    END AS verdict
FROM (
    SELECT *, true AS is_lake FROM daily_metrics_job
    UNION ALL BY NAME
    SELECT *, false AS is_lake FROM mart_quality_daily
)
GROUP BY 1, 2, 3
