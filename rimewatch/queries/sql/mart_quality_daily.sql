-- uses: qualified_readings
-- (2n + d) // 2d rounds n / d half up without leaving whole numbers.
SELECT
    observation_date, zone, room_id,
    total AS eligible_reading_count,
    total - cold - hot AS compliant_reading_count,
    cold AS too_cold_reading_count,
    hot AS too_hot_reading_count,
    (20000 * (total - cold - hot) + total) // (2 * total) / 100 AS temperature_compliance_rate_pct,
    sign(millidegrees) * ((2 * abs(millidegrees) + 10 * measured) // (20 * nullif(measured, 0))) / 100
        AS average_temperature_c,
    round(worst, 2)::DOUBLE AS maximum_deviation_c,
    sign(delay_micros) * ((2 * abs(delay_micros) + 1000 * total) // (2000 * total)) / 1000
        AS average_ingestion_delay_seconds
FROM (
    SELECT
        observation_date, zone, room_id,
        count(*) AS total,
        count_if(is_cold)::BIGINT AS cold,
        count_if(is_hot)::BIGINT AS hot,
        count(temperature_c) AS measured,
        sum((temperature_c * 1000)::BIGINT) AS millidegrees,
        max(temperature_deviation_c) AS worst,
        sum(epoch_us(received_at) - epoch_us(event_time)) AS delay_micros
    FROM qualified_readings
    WHERE is_eligible
    GROUP BY ALL
)
