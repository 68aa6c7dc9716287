-- uses: journal_payloads, audited_events
SELECT
    'uniform' AS method,
    count(*) AS considered_count,
    count(*) FILTER ((temperature_c BETWEEN 2 AND 8) IS NOT TRUE) AS out_of_range_count
FROM journal_payloads
UNION ALL
SELECT 'qualified', count(*), count(*) FILTER (NOT is_ok) FROM audited_events
