-- uses: live_files, table_settings
WITH partitions AS (
    SELECT
        table_ref, partition_day, count(*) AS data_files, sum(size_bytes)::BIGINT AS size_bytes,
        target_bytes
    FROM live_files
    JOIN table_settings USING (table_ref)
    GROUP BY ALL
)
SELECT
    *,
    greatest((size_bytes + target_bytes - 1) // target_bytes, 1) AS planned_files,
    data_files - planned_files AS files_saved,
    row_number() OVER (
        PARTITION BY table_ref ORDER BY files_saved DESC, partition_day NULLS FIRST
    )::INT AS priority
FROM partitions
WHERE files_saved > 0
