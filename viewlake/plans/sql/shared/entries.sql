-- Each object entry, with the time at which a later one replaced it.
SELECT
    * REPLACE (modified_at AT TIME ZONE 'UTC' AS modified_at),
    coalesce(storage_class, 'STANDARD') AS tier,
    CASE WHEN entry_kind <> 'upload' THEN lead(modified_at AT TIME ZONE 'UTC') OVER (
        PARTITION BY object_path, entry_kind = 'upload' ORDER BY modified_at, version_id
    ) END AS replaced_at,
    CASE
        WHEN entry_kind = 'upload' THEN 'incomplete'
        WHEN replaced_at IS NULL THEN 'current'
        ELSE 'noncurrent'
    END AS object_state
FROM storage_objects
