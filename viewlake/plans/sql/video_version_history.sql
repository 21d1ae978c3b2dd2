-- uses: documents, changes
SELECT
    video_id,
    count(*) FILTER (op = 'upsert') OVER in_order AS version_no,
    title, description, duration_seconds, size_bytes, upload_status,
    coalesce(broker_ts, indexed_at) AS valid_from,
    lead(broker_ts) OVER in_order AS valid_to,
    lead(op) OVER in_order AS ended_by,
    ended_by IS NULL AS is_current
FROM (SELECT *, 'upsert' AS op FROM documents UNION ALL BY NAME FROM changes)
WINDOW in_order AS (PARTITION BY video_id ORDER BY log_offset NULLS FIRST, log_partition)
QUALIFY op = 'upsert'
