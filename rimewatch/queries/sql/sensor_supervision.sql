-- uses: staged_readings, episodes
SELECT
    machine_id, reading_count, mean_delay_seconds, max_delay_seconds,
    coalesce(excursions, 0) AS excursion_count,
    coalesce(affected_batches, 0) AS affected_batch_count,
    mean_excursion_minutes
FROM (
    SELECT
        machine_id,
        count(*) AS reading_count,
        avg(ingestion_delay_seconds) AS mean_delay_seconds,
        max(ingestion_delay_seconds) AS max_delay_seconds
    FROM staged_readings
    GROUP BY ALL
)
LEFT JOIN (
    SELECT
        machine_id,
        count(*) AS excursions,
        count(DISTINCT batch_id) AS affected_batches,
        avg(duration_minutes) AS mean_excursion_minutes
    FROM episodes
    GROUP BY ALL
) USING (machine_id)
