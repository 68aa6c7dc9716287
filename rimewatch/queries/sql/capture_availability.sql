WITH days AS (
    SELECT *, unnest(range(date_trunc('day', started_at_utc), ended_at_utc, INTERVAL 1 DAY)) AS midnight
    FROM capture_runs
    WHERE ended_at_utc > started_at_utc AND lower(status) <> 'running'
), pieces AS (
    SELECT
        broker,
        midnight::DATE AS capture_date,
        epoch_us(greatest(started_at_utc, midnight)) AS begins,
        epoch_us(least(ended_at_utc, midnight + INTERVAL 1 DAY)) AS ends
    FROM days
)
SELECT
    broker, capture_date,
    count(*) AS run_count,
    sum(greatest(ends - greatest(begins, reached), 0)) / 1e6 AS covered_seconds,
    100 * covered_seconds / 86400 AS availability_pct
FROM (
    SELECT *, max(ends) OVER (
        PARTITION BY broker, capture_date ORDER BY begins
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS reached
    FROM pieces
)
GROUP BY broker, capture_date
