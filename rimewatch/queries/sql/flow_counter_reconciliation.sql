-- uses: counter_steps
SELECT
    site_id,
    sum(if(metric_name = 'mqtt_messages_received_total', step, 0)) AS received,
    sum(if(metric_name = 'bridge_messages_rejected_total', step, 0)) AS rejected,
    sum(if(metric_name = 'kafka_delivery_errors_total', step, 0)) AS undelivered,
    sum(if(metric_name = 'kafka_messages_published_total', step, 0)) AS published,
    sum(if(metric_name = 'kafka_messages_consumed_total', step, 0)) AS consumed,
    sum(if(metric_name = 'rows_inserted_total', step, 0)) AS inserted,
    sum(if(metric_name = 'duplicates_total', step, 0)) AS duplicates,
    sum(if(metric_name = 'dlq_messages_total', step, 0)) AS dead_letters,
    published - consumed AS not_consumed,
    consumed - inserted - duplicates - dead_letters AS unaccounted
FROM counter_steps
GROUP BY site_id
