WITH own AS (
    SELECT * FROM snapshot_files
),
inherited AS (
    SELECT s.snapshot_id, f.* EXCLUDE (snapshot_id)
    FROM table_snapshots s
    JOIN snapshot_files f ON f.snapshot_id = s.parent_id
),
differences AS (
    SELECT true AS added, * FROM own ANTI JOIN inherited USING (snapshot_id, file_path)
    UNION ALL BY NAME
    SELECT false AS added, * FROM inherited ANTI JOIN own USING (snapshot_id, file_path)
)
SELECT
    snapshot_id, table_ref, commit_kind,
    count(*) FILTER (added) AS files_added,
    coalesce(sum(record_count) FILTER (added), 0)::BIGINT AS records_added,
    coalesce(sum(size_bytes) FILTER (added), 0)::BIGINT AS bytes_added,
    count(*) FILTER (NOT added) AS files_removed,
    coalesce(sum(record_count) FILTER (NOT added), 0)::BIGINT AS records_removed,
    coalesce(sum(size_bytes) FILTER (NOT added), 0)::BIGINT AS bytes_removed
FROM table_snapshots
LEFT JOIN differences USING (snapshot_id)
WHERE parent_id IS NULL OR parent_id IN (SELECT snapshot_id FROM table_snapshots)
GROUP BY ALL
