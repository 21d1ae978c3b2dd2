-- uses: entries
SELECT
    version_id, object_path, object_state,
    (DATE '2024-02-01' - coalesce(replaced_at, modified_at)::DATE)::INT AS age_days,
    CASE
        WHEN object_state = 'incomplete' AND age_days >= 7 THEN 'abort'
        WHEN object_state = 'noncurrent' AND age_days >= 30 THEN 'expire'
        WHEN object_state <> 'current' OR entry_kind <> 'version' THEN 'keep'
        WHEN age_days >= 365 AND tier <> 'GLACIER' THEN 'to_archive'
        WHEN age_days >= 90 AND tier = 'STANDARD' THEN 'to_infrequent'
        ELSE 'keep'
    END AS action,
    size_bytes
FROM entries
