-- uses: weather_files
SELECT * EXCLUDE (document, observation)
FROM (
    SELECT
        document,
        document -> '$.payload.current' AS observation,
        document ->> 'payload_hash' AS payload_hash,
        file_name,
        document ->> 'source' AS source_name,
        document ->> 'source_url' AS source_url,
        document ->> 'site_id' AS site_id,
        try_cast(document ->> '$.requested_location.latitude' AS DECIMAL(9, 6)) AS requested_latitude,
        try_cast(document ->> '$.requested_location.longitude' AS DECIMAL(9, 6)) AS requested_longitude,
        try_cast(document ->> 'fetched_at' AS TIMESTAMPTZ) AS fetched_at,
        try_cast(observation ->> 'time' AS TIMESTAMPTZ) AS observed_at,
        try_cast(observation ->> 'temperature_2m' AS DECIMAL(6, 3)) AS temperature_c,
        try_cast(observation ->> 'relative_humidity_2m' AS DECIMAL(6, 3)) AS relative_humidity_pct,
        try_cast(observation ->> 'weather_code' AS INT) AS weather_code,
        try_cast(observation ->> 'wind_speed_10m' AS DECIMAL(7, 3)) AS wind_speed_kmh
    FROM weather_files
)
WHERE json_type(document, '$.payload') = 'OBJECT'
    AND (payload_hash || source_name || source_url || site_id || requested_latitude
        || requested_longitude || fetched_at) IS NOT NULL
    AND (observed_at IS NULL) = ((observation ->> 'time') IS NULL)
    AND (temperature_c IS NULL) = ((observation ->> 'temperature_2m') IS NULL)
    AND (relative_humidity_pct IS NULL) = ((observation ->> 'relative_humidity_2m') IS NULL)
    AND (weather_code IS NULL) = ((observation ->> 'weather_code') IS NULL)
    AND (wind_speed_kmh IS NULL) = ((observation ->> 'wind_speed_10m') IS NULL)
QUALIFY file_name = min(file_name) OVER (PARTITION BY payload_hash)
