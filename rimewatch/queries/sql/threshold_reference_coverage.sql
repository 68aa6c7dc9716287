-- uses: qualified_readings
SELECT
    site_id,
    count(*) AS reading_count,
    count(*) FILTER (NOT has_rule) AS unruled_count,
    count(*) FILTER (is_eligible) AS eligible_count,
    count(threshold_min_c + threshold_max_c) FILTER (is_eligible) AS covered_count,
    100 * covered_count / nullif(eligible_count, 0) AS coverage_pct,
    covered_count = nullif(eligible_count, 0) AS meets_target
FROM qualified_readings
GROUP BY site_id
