-- uses: live_event_enrichment
WITH taken AS (
    SELECT live_event_enrichment.*, received_at_utc, broker
    FROM live_event_enrichment
    JOIN capture_journal USING (id)
    ORDER BY id DESC
    LIMIT 240
)
SELECT
    machine_id, id, received_at_utc, room_id, latitude, longitude, temperature_c, status,
    (SELECT count(*) FROM capture_journal) AS total_messages,
    (SELECT count(*) FROM taken WHERE status = 'alarm') AS alarm_count,
    (SELECT arg_max(broker, id) FROM taken WHERE broker <> '') AS broker
FROM taken
WHERE machine_id <> ''
QUALIFY id = max(id) OVER (PARTITION BY machine_id)
