-- uses: all_events
SELECT
    event_day,
    count(*) FILTER (NOT from_log) AS rows_before,
    count(*) FILTER (from_log) AS rows_appended,
    count(*) AS rows_after,
    count(DISTINCT user_id) AS viewers,
    coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
    max(ingested_at) AS last_ingested_at
FROM all_events
GROUP BY ALL
