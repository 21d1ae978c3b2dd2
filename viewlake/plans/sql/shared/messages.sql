-- The messages of both logs.
SELECT * REPLACE (broker_ts AT TIME ZONE 'UTC' AS broker_ts), octet_length(msg_value) AS value_bytes
FROM (
    SELECT 'watch_log' AS log_name, * FROM watch_log
    UNION ALL BY NAME
    SELECT 'video_log' AS log_name, * FROM video_log
)
