-- uses: qualified_readings
SELECT
    *,
    if(is_fresh AND mart_row_count > 0 AND bad_state_count = 0 AND unruled_count = 0,
        'PASSED', 'FAILED') AS quality_gate,
    if(quality_gate = 'PASSED', mart_row_count, 0) AS published_row_count
FROM (
    SELECT
        site_id,
        count(*) AS raw_event_count,
        count(DISTINCT (observation_date, zone, room_id)) FILTER (is_eligible) AS mart_row_count,
        count(*) FILTER (state NOT IN ('RUNNING', 'IDLE', 'ALARM')) AS bad_state_count,
        count(*) FILTER (NOT has_rule) AS unruled_count,
        max(loaded_at) >= max(max(loaded_at)) OVER () - INTERVAL 2 HOUR AS is_fresh
    FROM qualified_readings
    GROUP BY site_id
)
