-- uses: distinct_events
SELECT
    video_id, title, count(DISTINCT user_id) AS viewers,
    count(*) FILTER (is_start) AS starts,
    count(*) FILTER (is_completion) AS completions,
    completions / nullif(starts, 0) AS completion_rate,
    duration_seconds * sum(least(greatest(coalesce(bytes_read, 0) / nullif(size_bytes, 0), 0), 1))
        FILTER (size_bytes > 0) AS watched_seconds
FROM distinct_events
LEFT JOIN video_index USING (video_id)
GROUP BY video_id, title, duration_seconds
