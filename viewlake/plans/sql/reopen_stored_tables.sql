-- uses: all_events, synced_documents
SELECT
    table_name, stage, count(video_id) AS row_count, count(DISTINCT video_id) AS video_count,
    coalesce(sum(size), 0)::BIGINT AS total_bytes
FROM (
    SELECT unnest(['watch_history', 'videos']) AS table_name, stage, stage = 'updated' AS is_late
    FROM unnest(['stored', 'reopened', 'updated']) AS stages (stage)
)
LEFT JOIN (
    SELECT 'watch_history' AS table_name, false AS is_late, video_id, bytes_read AS size FROM history
    UNION ALL SELECT 'watch_history', true, video_id, bytes_read FROM all_events
    UNION ALL SELECT 'videos', false, video_id, size_bytes FROM documents
    UNION ALL SELECT 'videos', true, video_id, size_bytes FROM synced_documents
) USING (table_name, is_late)
GROUP BY ALL
