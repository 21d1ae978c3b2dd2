-- uses: video_checked
SELECT topic, log_partition, log_offset, reason, value_bytes
FROM video_checked
WHERE reason IS NOT NULL
