WITH logged AS (
    SELECT
        received_at, loaded_at,
        ((-source_event_id - 1) // 1000000000000 - 1)::INT AS kafka_partition,
        (-source_event_id - 1) % 1000000000000 AS kafka_offset
    FROM sensor_readings
    WHERE source_event_id < -1000000000000
), heads AS (
    SELECT kafka_partition, received_at AS since, max(kafka_offset) AS head FROM logged GROUP BY ALL
)
SELECT
    logged.kafka_partition,
    date_trunc('hour', loaded_at) AS hour_start,
    count(*) AS loaded_count,
    greatest(max(head - kafka_offset), 0) AS max_lag,
    count(*) FILTER (head - kafka_offset > 100) AS over_limit_count
FROM logged
ASOF LEFT JOIN heads ON logged.kafka_partition = heads.kafka_partition AND loaded_at >= since
GROUP BY 1, 2
