-- uses: changes
WITH deciding AS (
    SELECT * FROM changes
    WHERE broker_ts <= TIMESTAMP '2024-01-25'
    QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY log_offset DESC, log_partition DESC) = 1
)
SELECT * EXCLUDE (indexed_at) FROM video_index ANTI JOIN deciding USING (video_id)
UNION ALL BY NAME
SELECT * EXCLUDE (log_partition, log_offset, broker_ts, op), broker_ts AS changed_at
FROM deciding
WHERE op = 'upsert'
