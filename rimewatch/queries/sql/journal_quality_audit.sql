-- uses: journal_payloads, audited_events
WITH RECURSIVE members(path, value) AS (
    SELECT '', payload FROM journal_payloads
    UNION ALL
    SELECT members.path || '.' || member.key, member.value
    FROM members, json_each(members.value) AS member
    WHERE json_type(members.value) = 'OBJECT'
)
SELECT
    count(*) AS event_count,
    min(received_at_utc) AS first_received_at,
    max(received_at_utc) AS last_received_at,
    count(DISTINCT date_trunc('hour', received_at_utc)) AS active_hour_count,
    (SELECT count(DISTINCT path) FROM members
        WHERE path <> '' AND json_type(value) IS DISTINCT FROM 'OBJECT') AS payload_field_count,
    count(*) FILTER (copies > 1) AS duplicated_hash_count,
    count(*) FILTER (NOT json_valid(payload_json)) AS unreadable_json_count,
    coalesce(sum(7 - list_count([event_time::VARCHAR, machine_id, machine_type, payload ->> 'zone',
        room_id, payload ->> 'temperature_c', state])), 0)::BIGINT AS missing_required_count,
    (SELECT count(*) FROM audited_events) AS eligible_count
FROM (SELECT *, count(*) OVER (PARTITION BY raw_hash) AS copies FROM journal_payloads)
