-- uses: watch_events, positions
WITH clocked AS (
    SELECT e.*, ingested_at + to_hours((log_offset >= coalesce(next_offset, 0))::INT) AS clock
    FROM watch_events e
    LEFT JOIN (FROM positions WHERE consumer_group = 'history-writer') USING (topic, log_partition)
)
SELECT
    event_type, video_id, user_id, session_id, bytes_read,
    if(took_clock, clock, event_ts) AS event_ts, clock AS ingested_at, event_day
FROM clocked
