-- uses: live_files, entries
WITH attributed AS (
    SELECT
        (SELECT first(table_ref ORDER BY length(table_location) DESC, table_ref) FROM catalog_tables
            WHERE starts_with(object_path, table_location || '/')) AS table_ref,
        CASE
            WHEN object_state = 'incomplete' THEN 'upload'
            WHEN object_state = 'noncurrent' THEN 'old_version'
            WHEN entry_kind = 'delete_marker' THEN 'marker'
            WHEN object_path IN (SELECT file_path FROM live_files) THEN 'live'
            WHEN object_path IN (SELECT file_path FROM snapshot_files) THEN 'history'
            ELSE 'unlisted'
        END AS kept_for,
        tier AS storage_class,
        size_bytes
    FROM entries
)
SELECT
    table_ref, kept_for, storage_class, count(*) AS entries,
    coalesce(sum(size_bytes), 0)::BIGINT AS size_bytes
FROM attributed
GROUP BY ALL
