-- uses: history, deciding_changes
SELECT
    event_day,
    count(*) AS rows_before,
    count(*) FILTER (op = 'delete') AS rows_removed,
    rows_before - rows_removed AS rows_after,
    coalesce(sum(bytes_read) FILTER (op IS DISTINCT FROM 'delete'), 0)::BIGINT AS bytes_after
FROM history
LEFT JOIN deciding_changes USING (video_id)
GROUP BY event_day
