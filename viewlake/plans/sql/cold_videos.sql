-- uses: history
SELECT
    video_id, upload_status, size_bytes, max(event_ts) AS last_watched_at,
    (DATE '2024-01-18' - max(event_day))::INT AS idle_days,
    count(DISTINCT user_id) AS past_viewers
FROM video_index
LEFT JOIN (FROM history WHERE event_day < DATE '2024-01-18') USING (video_id)
GROUP BY video_id, upload_status, size_bytes
HAVING idle_days IS NULL OR idle_days > 30
