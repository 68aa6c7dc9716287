WITH lines AS (
    SELECT
        try_cast(payload ->> 'timestamp' AS TIMESTAMPTZ)::DATE AS observation_date,
        payload ->> 'site_id' AS site_id,
        payload ->> 'zone' AS zone,
        payload ->> 'room_id' AS room_id,
        try_cast(payload ->> 'temperature_c' AS DECIMAL(28, 9)) AS temperature
    FROM (SELECT try_cast(payload_json AS JSON) AS payload FROM sensor_readings)
    WHERE (payload ->> 'machine_type') IN ('hvac_cold_room', 'sensor')
        AND json_type(payload, '$.temperature_c') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
), days AS (
    SELECT
        observation_date, site_id, zone, room_id,
        count(*) AS total,
        count(*) FILTER (temperature < 2) AS cold,
        count(*) FILTER (temperature > 8) AS hot,
        (sum(temperature) * 1000000000)::HUGEINT AS nanodegrees,
        max(greatest(2 - temperature, temperature - 8, 0)) AS worst
    FROM lines
    GROUP BY ALL
)
SELECT
    observation_date, site_id, zone, room_id,
    total AS eligible_reading_count,
    total - cold - hot AS compliant_reading_count,
    cold AS too_cold_reading_count,
    hot AS too_hot_reading_count,
    (20000 * (total - cold - hot) + total) // (2 * total) / 100 AS temperature_compliance_rate_pct,
    sign(nanodegrees) * ((2 * abs(nanodegrees) + 1000000 * total) // (2000000 * total)) / 1000
        AS average_temperature_c,
    round(worst, 3)::DOUBLE AS maximum_deviation_c
FROM days
