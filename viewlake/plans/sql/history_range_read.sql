-- uses: history
SELECT event_type, video_id, user_id, session_id, bytes_read, event_ts, ingested_at, event_day
FROM history
WHERE event_ts >= TIMESTAMP '2023-12-25 00:30:00' AND event_ts < TIMESTAMP '2023-12-27 04:00:00'
