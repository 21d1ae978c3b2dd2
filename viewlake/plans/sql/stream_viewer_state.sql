-- uses: all_events
SELECT
    user_id, count(*) AS events, coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
    min(event_ts) AS first_seen_at, max(event_ts) AS last_seen_at,
    last(video_id ORDER BY event_ts, video_id) AS last_video_id
FROM all_events
GROUP BY user_id
