-- uses: load_weather_snapshots
SELECT
    site_id, fetched_at, payload_hash, observed_at, temperature_c, relative_humidity_pct,
    row_number() OVER (PARTITION BY site_id ORDER BY fetched_at DESC, payload_hash DESC) AS recency_rank
FROM load_weather_snapshots
