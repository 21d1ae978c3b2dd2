WITH chosen AS (
    SELECT table_ref, snapshot_id, current_snapshot_id
    FROM table_snapshots
    JOIN catalog_tables USING (table_ref)
    WHERE committed_at <= TIMESTAMPTZ '2024-01-28 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY table_ref ORDER BY committed_at DESC, snapshot_id DESC) = 1
)
SELECT
    table_ref, file_path, snapshot_id, partition_day, record_count,
    EXISTS (
        FROM snapshot_files live
        WHERE live.snapshot_id = current_snapshot_id AND live.file_path = f.file_path
    ) AS still_live
FROM chosen
JOIN snapshot_files f USING (snapshot_id)
