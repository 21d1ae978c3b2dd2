-- uses: watch_checked
SELECT
    *,
    coalesce(event_type IN ('watch.started', 'WATCH_STARTED'), false) AS is_start,
    coalesce(event_type IN ('watch.completed', 'WATCH_COMPLETED'), false) AS is_completion
FROM watch_checked
WHERE reason IS NULL
