-- uses: journal_payloads
WITH measured AS (
    SELECT machine_type, temperature_c::DECIMAL(28, 9) AS degrees
    FROM journal_payloads
    WHERE machine_type IS NOT NULL AND temperature_c IS NOT NULL
), boxes AS (
    SELECT
        machine_type,
        quantile_cont(degrees, 0.25) AS q1,
        quantile_cont(degrees, 0.5) AS q2,
        quantile_cont(degrees, 0.75) AS q3
    FROM measured
    GROUP BY ALL
), fenced AS (
    SELECT *, degrees BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS is_inside
    FROM measured
    JOIN boxes USING (machine_type)
)
SELECT
    machine_type,
    count(*) AS reading_count,
    q1::DOUBLE AS q1_c,
    q2::DOUBLE AS median_c,
    q3::DOUBLE AS q3_c,
    least(min(degrees) FILTER (is_inside), q1)::DOUBLE AS lower_whisker_c,
    greatest(max(degrees) FILTER (is_inside), q3)::DOUBLE AS upper_whisker_c,
    count(*) FILTER (NOT is_inside) AS outlier_count
FROM fenced
GROUP BY machine_type, q1, q2, q3
