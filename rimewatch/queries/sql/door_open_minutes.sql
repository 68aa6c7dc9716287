WITH openings AS (
    SELECT DISTINCT
        site_id, zone, room_id, opened_at, closed_at,
        coalesce(closed_at > opened_at, false) AS is_complete
    FROM door_openings
), trimmed AS (
    SELECT site_id, zone, closed_at, greatest(opened_at, max(closed_at) OVER earlier) AS since
    FROM openings
    WHERE is_complete
    WINDOW earlier AS (
        PARTITION BY site_id, zone, room_id ORDER BY opened_at, closed_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), hours AS (
    SELECT *, unnest(range(date_trunc('hour', since), closed_at, INTERVAL 1 HOUR)) AS hour_start
    FROM trimmed
    WHERE since < closed_at
)
SELECT
    site_id, zone, hour_start,
    count(*) FILTER (is_complete) AS opening_count,
    count(*) FILTER (NOT is_complete) AS incomplete_count,
    coalesce(sum(micros), 0) / 60e6 AS door_open_minutes
FROM (
    SELECT site_id, zone, date_trunc('hour', opened_at) AS hour_start, is_complete FROM openings
    UNION ALL BY NAME
    SELECT
        site_id, zone, hour_start,
        epoch_us(least(closed_at, hour_start + INTERVAL 1 HOUR))
            - epoch_us(greatest(since, hour_start)) AS micros
    FROM hours
)
GROUP BY ALL
