-- uses: qualified_readings, load_weather_snapshots
-- The eligible readings that have a temperature, with the last outside temperature known by then.
SELECT reading.*, observation.temperature_c AS outside_c
FROM (SELECT * FROM qualified_readings WHERE is_eligible AND temperature_c IS NOT NULL) AS reading
ASOF LEFT JOIN (
    SELECT *
    FROM load_weather_snapshots
    WHERE observed_at IS NOT NULL AND temperature_c IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY site_id, observed_at ORDER BY fetched_at DESC, payload_hash DESC
    ) = 1
) AS observation ON reading.site_id = observation.site_id AND event_time >= observed_at
