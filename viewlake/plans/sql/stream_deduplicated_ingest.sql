-- uses: watch_events
SELECT DISTINCT event_type, video_id, user_id, session_id, bytes_read, event_ts, event_day
FROM watch_events
