-- uses: watch_events
SELECT
    time_bucket(INTERVAL 30 MINUTE, event_ts) - to_minutes(earlier) AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    video_id, count(*) AS events, count(*) FILTER (is_start) AS starts,
    coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
FROM watch_events, unnest([0, 30]) AS w(earlier)
GROUP BY window_start, video_id
