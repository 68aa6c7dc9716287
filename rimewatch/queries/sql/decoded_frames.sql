-- Each frame with its payload as JSON (null if it is none), and what a capture does with it.
SELECT
    *,
    try_cast(try(decode(payload)) AS JSON) AS document,
    row_number() OVER (PARTITION BY topic, payload ORDER BY frame_id) > 1 AS is_copy,
    EXISTS (
        SELECT 1 FROM signal_profile WHERE term_kind = 'topic_prefix' AND starts_with(topic, term)
    ) AS is_allowed
FROM mqtt_frames
