-- uses: history
WITH completions AS (
    SELECT user_id, video_id, event_ts FROM history WHERE is_completion
)
SELECT
    s.user_id, s.video_id, title,
    count(DISTINCT s.event_ts) AS open_starts, max(s.event_ts) AS last_started_at,
    EXISTS (FROM completions c WHERE c.user_id = s.user_id AND c.video_id = s.video_id)
        AS finished_before
FROM history s
JOIN video_index i ON i.video_id = s.video_id AND upload_status = 'completed'
WHERE is_start AND NOT EXISTS (
    FROM completions c
    WHERE c.user_id = s.user_id AND c.video_id = s.video_id AND c.event_ts >= s.event_ts
)
GROUP BY s.user_id, s.video_id, title
