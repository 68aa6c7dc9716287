-- uses: staged_readings
-- Every reading with its rule, its status and its distance to the bound that it breaks.
SELECT
    staged_readings.*,
    measurement_context,
    threshold_min_c,
    threshold_max_c,
    expected_interval_seconds,
    rule.machine_type IS NOT NULL AS has_rule,
    rule.temperature_rule_eligible IS TRUE AS is_eligible,
    is_eligible AND (temperature_c < threshold_min_c) IS TRUE AS is_cold,
    is_eligible AND NOT is_cold AND (temperature_c > threshold_max_c) IS TRUE AS is_hot,
    is_cold OR is_hot AS is_out,
    CASE WHEN is_cold THEN 'TOO_COLD' WHEN is_hot THEN 'TOO_HOT' WHEN is_eligible THEN 'OK'
        ELSE 'NOT_APPLICABLE' END AS temperature_status,
    CASE WHEN is_out THEN abs(temperature_c - if(is_cold, threshold_min_c, threshold_max_c))
        WHEN is_eligible THEN 0 END::DECIMAL(8, 3) AS temperature_deviation_c,
    event_time::DATE AS observation_date
FROM staged_readings
LEFT JOIN measurement_rules AS rule ON rule.machine_type = staged_readings.machine_type
