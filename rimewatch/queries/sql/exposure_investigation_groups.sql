-- uses: episodes
WITH RECURSIVE links AS (
    SELECT batch_id, machine_id FROM episodes WHERE is_confirmed AND batch_id <> ''
), reachable(batch_id, other_id) AS (
    SELECT batch_id, batch_id FROM links
    UNION
    SELECT reachable.batch_id, onward.batch_id
    FROM reachable
    JOIN links ON links.batch_id = reachable.other_id
    JOIN links AS onward USING (machine_id)
), members AS (
    SELECT batch_id, min(other_id) AS group_id FROM reachable GROUP BY batch_id
)
SELECT batch_id, group_id, group_batch_count, group_machine_count, group_episode_count
FROM members
JOIN (
    SELECT
        group_id,
        count(DISTINCT batch_id) AS group_batch_count,
        count(DISTINCT machine_id) AS group_machine_count,
        count(*) AS group_episode_count
    FROM links
    JOIN members USING (batch_id)
    GROUP BY group_id
) USING (group_id)
