-- uses: synced_documents, positions
SELECT
    d.* EXCLUDE (log_partition, log_offset, indexed_at),
    indexed_at + to_hours(if(d.log_offset >= coalesce(next_offset, 0), 1, 0)) AS indexed_at
FROM synced_documents d
LEFT JOIN video_log USING (log_partition, log_offset)
LEFT JOIN (FROM positions WHERE consumer_group = 'index-writer') USING (topic, log_partition)
