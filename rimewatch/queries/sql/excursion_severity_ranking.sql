-- uses: episodes
SELECT
    zone, machine_id, room_id, batch_id, excursion_number,
    started_at AS excursion_started_at,
    degree_micros / 6e7 AS excursion_degree_minutes,
    rank() OVER (PARTITION BY zone ORDER BY degree_micros DESC)::INT AS severity_rank,
    sum(degree_micros) OVER (PARTITION BY zone) / 6e7 AS zone_degree_minutes
FROM episodes
WHERE degree_micros IS NOT NULL
QUALIFY severity_rank <= 10
