-- uses: watch_events
SELECT
    event_day, event_type, count(*) AS events, count(DISTINCT user_id) AS viewers,
    count(DISTINCT video_id) AS videos, coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
FROM watch_events
GROUP BY ALL
