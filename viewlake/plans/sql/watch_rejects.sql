-- uses: watch_checked
SELECT topic, log_partition, log_offset, reason, value_bytes
FROM watch_checked
WHERE reason IS NOT NULL
