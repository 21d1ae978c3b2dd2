-- uses: history
WITH steps AS (
    SELECT
        video_id AS from_video_id,
        lead(video_id) OVER (PARTITION BY user_id, session_id ORDER BY event_ts, video_id)
            AS to_video_id
    FROM (
        SELECT DISTINCT user_id, session_id, video_id, event_ts
        FROM history
        WHERE is_start AND session_id <> ''
    )
)
SELECT
    from_video_id, to_video_id, count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_video_id) AS probability
FROM steps
WHERE from_video_id <> to_video_id
GROUP BY from_video_id, to_video_id
