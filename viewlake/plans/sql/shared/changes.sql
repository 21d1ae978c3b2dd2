-- uses: video_checked
SELECT log_partition, log_offset, broker_ts, op, video_id, document.*
FROM video_checked
WHERE reason IS NULL
