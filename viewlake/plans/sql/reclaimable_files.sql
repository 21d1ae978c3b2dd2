-- uses: expired
SELECT
    file_path, min(table_ref) AS table_ref, max(size_bytes) AS size_bytes,
    count(*) AS expired_snapshots, max(committed_at) AS last_listed_at
FROM snapshot_files
JOIN expired USING (snapshot_id)
WHERE file_path NOT IN (SELECT file_path FROM snapshot_files ANTI JOIN expired USING (snapshot_id))
GROUP BY file_path
