-- uses: episodes, data_coverage_daily
SELECT *, count(*) AS finding_count
FROM (
    SELECT
        machine_id, started_at::DATE AS alert_date,
        if(is_confirmed, 'investigate', 'watch') AS alert_level
    FROM episodes
    UNION ALL
    SELECT machine_id, observation_date, 'data_quality'
    FROM data_coverage_daily
    JOIN measurement_rules USING (machine_type)
    WHERE temperature_rule_eligible AND NOT meets_target
)
GROUP BY ALL
