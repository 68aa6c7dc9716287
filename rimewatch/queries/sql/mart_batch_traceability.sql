-- uses: episodes
SELECT
    batch_id,
    min(started_at) AS first_excursion_at,
    max(ended_at) AS last_excursion_at,
    count(*) AS excursion_count,
    sum(duration_minutes) AS observed_excursion_duration_minutes,
    sum(degree_micros) / 6e7 AS excursion_degree_minutes,
    max(deviation_c) AS maximum_deviation_c,
    bool_and(is_confirmed) AS has_confirmed_excursion
FROM episodes
WHERE is_confirmed AND batch_id IS NOT NULL
GROUP BY ALL
