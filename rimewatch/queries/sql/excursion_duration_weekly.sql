-- uses: episodes
SELECT
    date_trunc('week', started_at)::DATE AS week_start, zone,
    count(*) AS excursion_count,
    median(duration_minutes) AS median_duration_minutes,
    avg(duration_minutes) AS mean_duration_minutes,
    max(duration_minutes) AS maximum_duration_minutes
FROM episodes
GROUP BY ALL
