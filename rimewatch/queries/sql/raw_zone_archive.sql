SELECT
    source || strftime(hour_start, '/year=%Y/month=%m/day=%d/hour=%H') AS folder,
    source, hour_start,
    count(*) AS record_count,
    sum(bytes)::BIGINT AS byte_count
FROM (
    SELECT 'mqtt' AS source, date_trunc('hour', received_at) AS hour_start, octet_length(payload) AS bytes
    FROM mqtt_frames
    UNION ALL
    SELECT 'weather', date_trunc('hour', modified_at), strlen(document_text) FROM weather_documents
)
GROUP BY source, hour_start
