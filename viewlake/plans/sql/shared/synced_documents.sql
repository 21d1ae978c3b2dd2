-- uses: documents, deciding_changes
-- The index after all changes; a changed document has the position of its deciding change.
SELECT * FROM documents ANTI JOIN deciding_changes USING (video_id)
UNION ALL BY NAME
SELECT * EXCLUDE (op, broker_ts), TIMESTAMP '2024-02-01' AS indexed_at
FROM deciding_changes
WHERE op = 'upsert'
