-- uses: changes
SELECT * FROM changes
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY log_offset DESC, log_partition DESC) = 1
