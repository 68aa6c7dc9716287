WITH loads AS (
    SELECT 'platform' AS scope, NULL::VARCHAR AS site_id, received_at, loaded_at FROM sensor_readings
    UNION ALL
    SELECT 'site', site_id, received_at, loaded_at FROM sensor_readings
), successors AS (
    SELECT
        scope, site_id, loaded_at AS last_loaded_at,
        lead(loaded_at) OVER (PARTITION BY scope, site_id ORDER BY loaded_at) AS resumed_at,
        max(loaded_at) OVER () + INTERVAL 1 HOUR AS as_of
    FROM (SELECT DISTINCT scope, site_id, loaded_at FROM loads)
), outages AS (
    SELECT
        * EXCLUDE (as_of),
        (epoch_us(coalesce(resumed_at, as_of)) - epoch_us(last_loaded_at)) / 1e6 AS outage_seconds
    FROM successors
    WHERE outage_seconds > 1800
), counted AS (
    SELECT
        *,
        CASE WHEN outage_seconds > 7200 THEN 'error' ELSE 'warn' END AS status,
        (
            SELECT count(*)
            FROM loads
            WHERE loads.scope = outages.scope
                AND loads.site_id IS NOT DISTINCT FROM outages.site_id
                AND received_at <= last_loaded_at + INTERVAL 1800 SECOND
                AND loaded_at > last_loaded_at
        ) AS backlog_count
    FROM outages
)
SELECT
    *,
    CASE WHEN backlog_count > 0 THEN 'loading_delayed' ELSE 'collection_stopped' END AS outage_kind
FROM counted
