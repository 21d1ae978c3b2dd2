-- The stored history with UTC times, its day, and the kind of each event.
SELECT
    * REPLACE (
        event_ts AT TIME ZONE 'UTC' AS event_ts, ingested_at AT TIME ZONE 'UTC' AS ingested_at
    ),
    (event_ts AT TIME ZONE 'UTC')::DATE AS event_day,
    coalesce(event_type IN ('watch.started', 'WATCH_STARTED'), false) AS is_start,
    coalesce(event_type IN ('watch.completed', 'WATCH_COMPLETED'), false) AS is_completion
FROM watch_history
