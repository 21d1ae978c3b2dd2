-- uses: synced_documents
WITH fields AS (
    SELECT
        video_id, field, place,
        to_json(i) ->> field AS was, to_json(s) ->> field AS becomes
    FROM video_index i
    JOIN synced_documents s USING (video_id),
        unnest([
            'title', 'description', 'duration_seconds', 'size_bytes', 'upload_status',
            'created_at', 'updated_at'
        ]) WITH ORDINALITY AS f(field, place)
)
SELECT
    video_id, 'stale' AS drift,
    string_agg(field, ',' ORDER BY place) AS changed_fields,
    coalesce(
        string_agg(field, ',' ORDER BY place) FILTER (was <> '' AND coalesce(becomes, '') = ''), ''
    ) AS blanked_fields
FROM fields
WHERE was IS DISTINCT FROM becomes
GROUP BY video_id
UNION ALL
SELECT video_id, 'missing', '', '' FROM synced_documents ANTI JOIN video_index USING (video_id)
UNION ALL
SELECT video_id, 'obsolete', '', '' FROM video_index ANTI JOIN synced_documents USING (video_id)
