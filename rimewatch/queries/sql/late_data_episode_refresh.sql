-- uses: qualified_readings
WITH versions AS (
    SELECT *, true AS is_new FROM qualified_readings WHERE is_eligible
    UNION ALL
    SELECT *, false FROM qualified_readings
    WHERE is_eligible AND loaded_at <= event_time + INTERVAL 15 MINUTE
), marked AS (
    SELECT *, (epoch_us(event_time) - lag(if(is_out, epoch_us(event_time), NULL))
        OVER (PARTITION BY is_new, machine_id ORDER BY event_time, raw_hash)
        <= 300000000) IS NOT TRUE AS starts
    FROM versions
), runs AS (
    SELECT *, count_if(starts) OVER (PARTITION BY is_new, machine_id ORDER BY event_time, raw_hash) AS run
    FROM marked
    WHERE is_out
), both_tables AS (
    SELECT
        is_new, machine_id,
        first(raw_hash ORDER BY event_time, raw_hash) AS first_raw_hash,
        min(event_time) AS excursion_started_at,
        max(event_time) AS ended_at,
        count(*) AS readings
    FROM runs
    GROUP BY is_new, machine_id, run, zone, room_id, batch_id
)
SELECT
    first_raw_hash, machine_id, excursion_started_at,
    CASE WHEN earlier.readings IS NULL THEN 'insert' WHEN later.readings IS NULL THEN 'delete'
        ELSE 'update' END AS change_kind,
    earlier.ended_at AS old_ended_at,
    later.ended_at AS new_ended_at,
    earlier.readings AS old_reading_count,
    later.readings AS new_reading_count
FROM (SELECT * FROM both_tables WHERE NOT is_new) AS earlier
FULL JOIN (SELECT * FROM both_tables WHERE is_new) AS later
    USING (first_raw_hash, machine_id, excursion_started_at)
WHERE earlier.ended_at IS DISTINCT FROM later.ended_at OR earlier.readings <> later.readings
