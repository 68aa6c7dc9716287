-- uses: journal_payloads
SELECT
    id,
    strftime(received_at_utc AT TIME ZONE 'Europe/Paris', '%H:%M:%S') AS received_time_local,
    sender AS machine_id,
    machine_type,
    coalesce(nullif(supplier, ''), noted_supplier) AS supplier,
    coalesce(nullif(payload ->> 'site_label', ''), place.site_label) AS site_label,
    coalesce(nullif(payload ->> 'zone', ''), place.zone) AS zone,
    coalesce(nullif(event.room_id, ''), place.room_id) AS room_id,
    coalesce(nullif(try_cast(payload ->> 'latitude' AS DOUBLE), 0), place.latitude) AS latitude,
    coalesce(nullif(try_cast(payload ->> 'longitude' AS DOUBLE), 0), place.longitude) AS longitude,
    coalesce(nullif(payload ->> 'batch_id', ''), payload ->> 'lot_id') AS batch_id,
    temperature_c,
    CASE
        WHEN state = 'ALARM' OR alarm_code <> '' THEN 'alarm'
        WHEN machine_type IN ('hvac_cold_room', 'sensor') AND temperature_c NOT BETWEEN 2 AND 8
            THEN 'warning'
        WHEN state = 'IDLE' THEN 'idle'
        ELSE 'normal'
    END AS status
FROM (
    SELECT *, coalesce(nullif(machine_id, ''), noted_machine_id) AS sender FROM journal_payloads
) AS event
LEFT JOIN machine_locations AS place ON place.machine_id = sender
