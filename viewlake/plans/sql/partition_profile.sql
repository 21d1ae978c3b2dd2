-- uses: live_files
SELECT
    table_ref, partition_day, count(*) AS data_files,
    sum(f.record_count)::BIGINT AS record_count, sum(f.size_bytes)::BIGINT AS size_bytes,
    min(f.size_bytes) AS smallest_file_bytes, max(f.size_bytes) AS largest_file_bytes,
    sum(f.size_bytes) / nullif(sum(sum(f.size_bytes)) OVER (PARTITION BY table_ref), 0) AS size_share
FROM live_files f
GROUP BY table_ref, partition_day
