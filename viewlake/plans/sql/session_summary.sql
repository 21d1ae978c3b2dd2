-- uses: distinct_events
SELECT
    user_id, session_id, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    count(*) AS events, count(DISTINCT video_id) AS videos,
    count(*) FILTER (is_completion) AS completions,
    coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
    first(video_id ORDER BY event_ts, video_id) AS first_video_id,
    last(video_id ORDER BY event_ts, video_id) AS last_video_id
FROM distinct_events
WHERE session_id <> ''
GROUP BY ALL
