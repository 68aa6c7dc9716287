-- uses: audited_events
WITH rooms AS (
    SELECT site_id, room_id, count(*) FILTER (NOT is_ok) AS bad, count(*) FILTER (is_ok) AS good
    FROM audited_events
    WHERE site_id <> '' AND room_id <> ''
    GROUP BY ALL
), shifted AS (
    -- Every table with the same margins differs from the observed one by a shift along a diagonal.
    SELECT
        site_id, a.room_id AS room_a, b.room_id AS room_b,
        a.bad AS out_a, a.good AS ok_a, b.bad AS out_b, b.good AS ok_b,
        unnest(generate_series(-least(a.bad, b.good), least(a.good, b.bad))) AS shift
    FROM rooms AS a
    JOIN rooms AS b USING (site_id)
    WHERE a.room_id < b.room_id
), weighted AS (
    SELECT
        *,
        exp(log_weight - max(log_weight) OVER pair) AS weight,
        log_weight - max(log_weight) FILTER (shift = 0) OVER pair <= ln(1 + 1e-7) AS is_as_extreme
    FROM (
        SELECT *, -lgamma(out_a + shift + 1) - lgamma(ok_a - shift + 1)
            - lgamma(out_b - shift + 1) - lgamma(ok_b + shift + 1) AS log_weight
        FROM shifted
    )
    WINDOW pair AS (PARTITION BY site_id, room_a, room_b)
)
SELECT
    * EXCLUDE (p),
    100 * out_a / (out_a + ok_a) - 100 * out_b / (out_b + ok_b) AS risk_difference_points,
    out_a * ok_b / nullif(ok_a * out_b, 0) AS odds_ratio,
    if(p < 1e-100, 0, p) AS p_value,
    p < 0.05 AS reject_independence
FROM (
    SELECT
        site_id, room_a, room_b, out_a, ok_a, out_b, ok_b,
        least(sum(weight) FILTER (is_as_extreme) / sum(weight), 1) AS p
    FROM weighted
    GROUP BY ALL
)
