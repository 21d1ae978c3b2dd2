-- uses: deciding_changes
SELECT
    video_id, if(op = 'upsert', 'index', 'delete') AS action, 'videos' AS index_name,
    title, description, duration_seconds, size_bytes, upload_status, created_at, updated_at,
    if(op = 'upsert', TIMESTAMP '2024-02-01', NULL) AS indexed_at
FROM deciding_changes
