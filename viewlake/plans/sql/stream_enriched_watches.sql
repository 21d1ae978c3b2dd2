-- uses: watch_events
SELECT
    event_day,
    CASE
        WHEN indexed_at IS NULL THEN 'unindexed'
        WHEN coalesce(duration_seconds, 0) <= 0 THEN 'unknown'
        WHEN duration_seconds < 240 THEN 'short'
        WHEN duration_seconds < 1200 THEN 'medium'
        ELSE 'long'
    END AS length_band,
    count(*) AS events, count(*) FILTER (is_start) AS starts,
    count(*) FILTER (is_completion) AS completions, coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
FROM watch_events
LEFT JOIN video_index USING (video_id)
GROUP BY ALL
