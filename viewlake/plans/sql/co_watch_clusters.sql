-- uses: session_overlaps
WITH RECURSIVE links AS MATERIALIZED (
    FROM session_overlaps WHERE shared_sessions * 10 >= greatest(sessions, other_sessions)
),
reached AS (
    SELECT DISTINCT video_id AS origin, video_id FROM watch_history
    UNION
    SELECT origin, other_video_id FROM reached JOIN links USING (video_id)
    WHERE origin < other_video_id
)
SELECT video_id, min(origin) AS cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM reached
GROUP BY video_id
