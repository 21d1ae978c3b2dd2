-- uses: watch_events, changes
SELECT
    w.log_partition, w.log_offset, w.video_id, w.event_ts,
    CASE
        WHEN c.op = 'delete' THEN 'deleted'
        WHEN c.op = 'upsert' OR i.video_id IS NOT NULL THEN 'live'
        ELSE 'unknown'
    END AS video_state,
    if(c.op IS NULL, i.title, c.title) AS title,
    if(c.op IS NULL, i.size_bytes, c.size_bytes) AS size_bytes,
    if(c.op IS NULL, i.upload_status, c.upload_status) AS upload_status
FROM watch_events w
LEFT JOIN changes c ON c.video_id = w.video_id AND c.broker_ts <= w.event_ts
LEFT JOIN video_index i ON i.video_id = w.video_id
QUALIFY row_number() OVER (
    PARTITION BY w.log_partition, w.log_offset ORDER BY c.log_offset DESC, c.log_partition DESC
) = 1
