-- uses: excursion_readings
WITH trimmed AS (
    SELECT
        room_id,
        epoch_us(greatest(opened_at, max(closed_at) OVER earlier)) AS since,
        epoch_us(closed_at) AS until
    FROM door_openings
    WHERE closed_at > opened_at
    WINDOW earlier AS (
        PARTITION BY room_id ORDER BY opened_at, closed_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), episodes AS (
    SELECT
        first(raw_hash ORDER BY event_time, raw_hash) AS first_raw_hash,
        machine_id, room_id,
        min(event_time) AS started_at,
        max(event_time) AS ended_at
    FROM excursion_readings
    GROUP BY machine_id, zone, room_id, batch_id, excursion_number
), spans AS (
    SELECT
        *,
        epoch_us(started_at) AS started,
        epoch_us(ended_at) AS ended,
        CASE WHEN room_id IN (SELECT room_id FROM door_openings) THEN 60e6 END AS one_minute
    FROM episodes
)
SELECT
    first_raw_hash, machine_id, room_id, started_at AS excursion_started_at,
    sum(greatest(least(until, started) - greatest(since, started - 600000000), 0)
        * (since IS NOT NULL)::INT / one_minute) AS open_minutes_before,
    sum(greatest(least(until, ended) - greatest(since, started), 0)
        * (since IS NOT NULL)::INT / one_minute) AS open_minutes_during
FROM spans LEFT JOIN trimmed USING (room_id)
GROUP BY ALL
