-- uses: weather_files, load_weather_snapshots
SELECT
    newest.*,
    stored.file_name IS NOT NULL AS is_loaded,
    fetched_at AS snapshot_fetched_at,
    observed_at,
    temperature_c
FROM (
    SELECT
        document ->> 'site_id' AS site_id, file_name, modified_at,
        document ->> 'payload_hash' AS payload_hash
    FROM weather_files
    WHERE site_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY site_id ORDER BY modified_at DESC, file_name DESC) = 1
) AS newest
LEFT JOIN load_weather_snapshots AS stored USING (payload_hash)
