-- uses: journal_payloads
SELECT
    dimension, label,
    count(*) AS event_count,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, min(id))::INT AS label_rank
FROM (
    SELECT id, 'classification' AS dimension, classification AS label FROM capture_journal
    UNION ALL
    SELECT
        id,
        unnest(['state', 'machine_type', 'supplier']),
        coalesce(nullif(unnest([state, machine_type, supplier]), ''), 'n/a')
    FROM journal_payloads
    WHERE len(json_keys(payload)) > 0
    UNION ALL
    SELECT id, 'alarm_code', alarm_code FROM journal_payloads WHERE alarm_code <> ''
)
GROUP BY dimension, label
QUALIFY dimension = 'classification' OR label_rank <= 8
UNION ALL
SELECT 'total', 'all', count(*), 1 FROM capture_journal
