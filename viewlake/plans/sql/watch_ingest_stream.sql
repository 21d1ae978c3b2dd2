-- uses: watch_events
SELECT event_type, video_id, user_id, session_id, bytes_read, event_ts, ingested_at, event_day
FROM watch_events
