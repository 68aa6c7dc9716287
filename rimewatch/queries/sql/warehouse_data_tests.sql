-- uses: fct_sensor_reading, mart_batch_traceability
WITH tested(model_name, column_name, value) AS (
    SELECT 'raw', unnest(['raw_hash', 'event_time', 'machine_id']),
        unnest([raw_hash, event_time::VARCHAR, machine_id])
    FROM sensor_readings
    UNION ALL
    SELECT 'rules', unnest(['machine_type', 'measurement_context', 'temperature_rule_eligible']),
        unnest([machine_type, measurement_context, temperature_rule_eligible::VARCHAR])
    FROM measurement_rules
    UNION ALL
    SELECT 'staging', unnest(['raw_hash', 'machine_id', 'state', 'machine_type']),
        unnest([raw_hash, machine_id, state, machine_type])
    FROM fct_sensor_reading
    UNION ALL
    SELECT 'status', unnest(['temperature_status', 'measurement_context']),
        unnest([temperature_status, measurement_context])
    FROM fct_sensor_reading
    UNION ALL
    SELECT 'fact', 'raw_hash', raw_hash FROM fct_sensor_reading
    UNION ALL
    SELECT 'batch_mart', 'batch_id', batch_id FROM mart_batch_traceability
), declared AS (
    SELECT model_name, column_name, unnest(test_names) AS test_name
    FROM (VALUES
        ('raw', 'raw_hash', ['not_null', 'unique']),
        ('raw', 'event_time', ['not_null']),
        ('raw', 'machine_id', ['not_null']),
        ('rules', 'machine_type', ['not_null', 'unique']),
        ('rules', 'measurement_context', ['not_null']),
        ('rules', 'temperature_rule_eligible', ['not_null']),
        ('staging', 'raw_hash', ['not_null', 'unique']),
        ('staging', 'machine_id', ['not_null']),
        ('staging', 'state', ['accepted_values']),
        ('staging', 'machine_type', ['relationships']),
        ('status', 'temperature_status', ['not_null', 'accepted_values']),
        ('status', 'measurement_context', ['not_null']),
        ('fact', 'raw_hash', ['not_null', 'unique']),
        ('batch_mart', 'batch_id', ['not_null', 'unique'])
    ) AS tests(model_name, column_name, test_names)
)
SELECT
    model_name, column_name, test_name,
    coalesce(sum(CASE
        WHEN value IS NULL THEN if(test_name = 'not_null', occurrences, 0)
        WHEN test_name = 'unique' THEN (occurrences > 1)::INT
        WHEN test_name = 'accepted_values' AND column_name = 'state'
            THEN (value NOT IN ('RUNNING', 'IDLE', 'ALARM'))::INT
        WHEN test_name = 'accepted_values'
            THEN (value NOT IN ('OK', 'TOO_COLD', 'TOO_HOT', 'NOT_APPLICABLE'))::INT
        WHEN test_name = 'relationships'
            AND value NOT IN (SELECT machine_type FROM measurement_rules) THEN occurrences
    END), 0)::BIGINT AS failure_count,
    if(failure_count = 0, 'pass', 'fail') AS status
FROM declared
LEFT JOIN (SELECT *, count(*) AS occurrences FROM tested GROUP BY ALL) USING (model_name, column_name)
GROUP BY 1, 2, 3
