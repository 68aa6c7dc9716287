-- uses: episodes
SELECT
    started_at::DATE AS start_date, zone,
    count(*) AS excursion_count,
    count(*) FILTER (is_confirmed) AS confirmed_count,
    count(DISTINCT machine_id) AS machine_count
FROM episodes
GROUP BY ALL
