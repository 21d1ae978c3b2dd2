-- uses: watch_events
WITH marked AS (
    SELECT user_id, event_ts, bytes_read, if(
        event_ts <= lag(event_ts) OVER (PARTITION BY user_id ORDER BY event_ts) + INTERVAL 30 MINUTE,
        NULL, event_ts
    ) AS opening
    FROM watch_events
)
SELECT
    user_id, started_at, max(event_ts) AS ended_at, count(*) AS events,
    coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
FROM (SELECT *, max(opening) OVER (PARTITION BY user_id ORDER BY event_ts) AS started_at FROM marked)
GROUP BY user_id, started_at
