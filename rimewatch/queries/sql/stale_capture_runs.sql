SELECT
    id, broker, started_at_utc, ended_at_utc, duration_seconds, status,
    ended_at_utc IS NULL AS missing_end,
    lower(status) = 'running' AS marked_running
FROM capture_runs
WHERE missing_end OR marked_running
