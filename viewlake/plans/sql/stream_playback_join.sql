-- uses: watch_events
SELECT
    s.log_partition, s.log_offset, s.user_id, s.video_id, s.event_ts AS started_at,
    min(c.event_ts) AS completed_at
FROM (FROM watch_events WHERE is_start) s
LEFT JOIN (FROM watch_events WHERE is_completion) c
    ON c.user_id = s.user_id AND c.video_id = s.video_id
    AND coalesce(c.session_id, '') = coalesce(s.session_id, '')
    AND c.event_ts BETWEEN s.event_ts AND s.event_ts + INTERVAL 4 HOUR
GROUP BY ALL
