-- uses: held_alert_firings, error_alert_firings
WITH firings AS (
    SELECT *, coalesce(resolved_at, 'infinity') AS ends_at
    FROM (FROM held_alert_firings UNION ALL BY NAME FROM error_alert_firings)
), starts AS (
    SELECT DISTINCT site_id, fired_at AS started_at
    FROM firings AS own
    WHERE NOT EXISTS (
        FROM firings
        WHERE site_id = own.site_id AND fired_at < own.fired_at AND ends_at >= own.fired_at
    )
), incidents AS (
    SELECT
        firings.site_id, started_at,
        nullif(max(ends_at), 'infinity') AS resolved_at,
        count(*) AS firing_count,
        first(alert_name ORDER BY fired_at, alert_name, job_name) AS first_alert_name,
        first(job_name ORDER BY fired_at, alert_name, job_name) AS first_job_name,
        list_sort(list(DISTINCT alert_name)) AS alert_names,
        min(severity) AS severity
    FROM firings ASOF JOIN starts ON firings.site_id = starts.site_id AND fired_at >= started_at
    GROUP BY 1, 2
)
SELECT
    incidents.*,
    max(loaded_at) FILTER (loaded_at < started_at) AS last_healthy_load_at,
    count(*) FILTER (event_time BETWEEN started_at AND coalesce(resolved_at, 'infinity'))
        AS reading_count,
    count(DISTINCT batch_id)
        FILTER (event_time BETWEEN started_at AND coalesce(resolved_at, 'infinity')) AS batch_count
FROM incidents LEFT JOIN sensor_readings ON incidents.site_id = sensor_readings.site_id
GROUP BY ALL
