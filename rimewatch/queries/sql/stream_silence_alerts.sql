SELECT
    machine_id,
    received_at AS silent_since,
    received_at + INTERVAL 300 SECOND AS alert_at,
    resumed_at,
    (epoch_us(coalesce(resumed_at, latest)) - epoch_us(received_at)) / 1e6 AS silent_seconds
FROM (
    SELECT
        machine_id, received_at,
        lead(received_at) OVER (PARTITION BY machine_id ORDER BY received_at) AS resumed_at,
        max(received_at) OVER () AS latest
    FROM sensor_readings
)
WHERE silent_seconds > 300
