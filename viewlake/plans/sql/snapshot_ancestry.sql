WITH RECURSIVE links AS (
    SELECT s.snapshot_id, s.table_ref, p.snapshot_id AS parent
    FROM table_snapshots s
    LEFT JOIN table_snapshots p ON p.snapshot_id = s.parent_id AND p.table_ref = s.table_ref
),
rooted AS (
    SELECT snapshot_id, snapshot_id AS root_id, 0::BIGINT AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT l.snapshot_id, root_id, depth + 1 FROM rooted r JOIN links l ON l.parent = r.snapshot_id
),
current_line AS (
    SELECT snapshot_id, parent
    FROM links
    JOIN catalog_tables USING (table_ref)
    WHERE snapshot_id = current_snapshot_id
    UNION
    SELECT l.snapshot_id, l.parent FROM current_line c JOIN links l ON l.snapshot_id = c.parent
)
SELECT
    snapshot_id, table_ref, root_id, depth,
    snapshot_id IN (SELECT snapshot_id FROM current_line) AS on_current_line
FROM links
LEFT JOIN rooted USING (snapshot_id)
