-- uses: audited_events
SELECT
    room_id,
    count(*) FILTER (is_ok) AS compliant_count,
    count(*) FILTER (NOT is_ok) AS out_of_range_count,
    100 * out_of_range_count / nullif(count(is_ok), 0) AS out_of_range_pct
FROM (SELECT DISTINCT room_id FROM machine_locations WHERE room_id IS NOT NULL)
LEFT JOIN audited_events USING (room_id)
GROUP BY room_id
