-- uses: entries, live_files
SELECT
    table_ref,
    count(*) AS data_files,
    sum(record_count)::BIGINT AS record_count,
    sum(f.size_bytes)::BIGINT AS size_bytes,
    min(modified_at::DATE + 365) AS first_due_on
FROM live_files f JOIN entries ON object_path = file_path
WHERE object_state = 'current' AND entry_kind = 'version' AND tier <> 'GLACIER'
    AND modified_at::DATE + 365 <= DATE '2024-02-01' + 30
GROUP BY table_ref
