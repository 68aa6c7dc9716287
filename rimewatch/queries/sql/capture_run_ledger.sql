-- uses: decoded_frames
SELECT
    id, broker, started_at_utc,
    coalesce(last_heard_at, ended_at_utc) AS ended_at_utc,
    coalesce('finished stored=' || stored_count || ' duplicates=' || duplicate_count
        || ' ignored=' || ignored_count, status) AS status,
    stored_count, duplicate_count, ignored_count
FROM capture_runs
LEFT JOIN (
    SELECT
        run_id AS id,
        max(received_at) AS last_heard_at,
        count(*) FILTER (is_allowed AND NOT is_copy) AS stored_count,
        count(*) FILTER (is_allowed AND is_copy) AS duplicate_count,
        count(*) FILTER (NOT is_allowed) AS ignored_count
    FROM decoded_frames
    GROUP BY run_id
) USING (id)
