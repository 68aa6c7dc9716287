-- uses: qualified_readings
-- The out-of-range readings with their neighbours, their run and the time that they stand for.
SELECT
    *,
    count_if(starts_excursion) OVER (PARTITION BY machine_id ORDER BY event_time, raw_hash)::BIGINT
        AS excursion_number,
    least(epoch_us(next_event_time) - epoch_us(event_time), expected_interval_seconds * 1000000::BIGINT)
        AS represented_micros
FROM (
    SELECT
        *,
        lag(event_time) OVER in_order AS previous_event_time,
        lead(event_time) OVER in_order AS next_event_time,
        (epoch_us(event_time) - lag(if(is_out, epoch_us(event_time), NULL)) OVER in_order
            <= 300000000) IS NOT TRUE AS starts_excursion
    FROM qualified_readings
    WHERE is_eligible
    WINDOW in_order AS (PARTITION BY machine_id ORDER BY event_time, raw_hash)
)
WHERE is_out
