-- uses: journal_payloads
SELECT
    id,
    CASE
        WHEN temperature_c IS NULL THEN []
        WHEN (machine_type IN ('hvac_cold_room', 'sensor')) IS NOT TRUE THEN ['process_temperature']
        WHEN temperature_c > 8 THEN ['too_hot']
        WHEN temperature_c < 2 THEN ['too_cold']
        ELSE ['in_range']
    END
    || if(state = 'ALARM' OR alarm_code <> '', ['alarm:' || coalesce(nullif(alarm_code, ''), 'none')], [])
    || if(vibration_mm_s >= 4, ['high_vibration'], []) AS reading_labels
FROM journal_payloads
