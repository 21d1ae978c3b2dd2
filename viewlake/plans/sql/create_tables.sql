SELECT * FROM (VALUES
    ('column', 'event_type', 'string'),
    ('column', 'video_id', 'string'),
    ('column', 'user_id', 'string'),
    ('column', 'session_id', 'string'),
    ('column', 'bytes_read', 'bigint'),
    ('column', 'event_ts', 'timestamp'),
    ('column', 'ingested_at', 'timestamp'),
    ('partition', 'event_day', 'date'),
    ('property', 'write.format.default', 'parquet'),
    ('property', 'write.parquet.compression-codec', 'zstd'),
    ('property', 'write.target-file-size-bytes', '134217728'),
    ('property', 'history.expire.max-snapshot-age-ms', '432000000')
) AS declared(kind, item, detail)
UNION ALL
SELECT 'rows', 'watch_history', count(*)::VARCHAR FROM watch_history
