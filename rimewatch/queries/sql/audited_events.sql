-- uses: journal_payloads
-- The journal's eligible events; one without a temperature or a bound is not proven compliant.
SELECT site_id, room_id, (temperature_c BETWEEN threshold_min_c AND threshold_max_c) IS TRUE AS is_ok
FROM journal_payloads
JOIN measurement_rules USING (machine_type)
WHERE temperature_rule_eligible
