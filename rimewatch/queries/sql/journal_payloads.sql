-- Each journal row with its payload if that is a JSON object, and the payload's own fields.
SELECT
    id, received_at_utc, broker, topic, classification, raw_hash, payload_json, payload,
    journal.machine_id AS noted_machine_id,
    journal.supplier AS noted_supplier,
    try_cast(payload ->> 'timestamp' AS TIMESTAMPTZ) AS event_time,
    payload ->> 'machine_id' AS machine_id,
    payload ->> 'machine_type' AS machine_type,
    payload ->> 'supplier' AS supplier,
    payload ->> 'site_id' AS site_id,
    payload ->> 'room_id' AS room_id,
    payload ->> 'state' AS state,
    payload ->> 'alarm_code' AS alarm_code,
    try_cast((payload -> 'temperature_c')::VARCHAR AS DOUBLE) AS temperature_c,
    try_cast((payload -> 'vibration_mm_s')::VARCHAR AS DOUBLE) AS vibration_mm_s
FROM (
    SELECT *, if(json_type(document) = 'OBJECT', document, NULL) AS payload
    FROM (SELECT *, try_cast(payload_json AS JSON) AS document FROM capture_journal)
) AS journal
