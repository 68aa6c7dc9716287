SELECT
    * EXCLUDE (payload_json)
      REPLACE (upper(state) AS state, nullif(upper(alarm_code), '') AS alarm_code),
    (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS ingestion_delay_seconds
FROM sensor_readings
