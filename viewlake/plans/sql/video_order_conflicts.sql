-- uses: deciding_changes
WITH last_arrivals AS (
    SELECT * FROM changes
    QUALIFY row_number() OVER (
        PARTITION BY video_id ORDER BY broker_ts DESC, log_offset DESC, log_partition DESC
    ) = 1
)
SELECT
    video_id,
    d.op AS deciding_op, d.log_partition AS deciding_partition, d.log_offset AS deciding_offset,
    a.op AS latest_op, a.log_partition AS latest_partition, a.log_offset AS latest_offset
FROM deciding_changes d JOIN last_arrivals a USING (video_id)
WHERE d.log_partition <> a.log_partition
