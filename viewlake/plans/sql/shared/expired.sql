-- uses: table_settings
SELECT snapshot_id, table_ref, committed_at AT TIME ZONE 'UTC' AS committed_at, max_age_ms
FROM table_snapshots s
JOIN table_settings USING (table_ref)
WHERE epoch_us(TIMESTAMP '2024-02-01') - epoch_us(s.committed_at) > max_age_ms * 1000
    AND snapshot_id IS DISTINCT FROM current_snapshot_id
