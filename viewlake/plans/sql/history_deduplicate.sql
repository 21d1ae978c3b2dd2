-- uses: history
SELECT
    event_type, video_id, user_id, session_id, bytes_read, event_ts,
    min(ingested_at) AS ingested_at, event_day, count(*) AS copies
FROM history
GROUP BY ALL
