-- uses: distinct_events
WITH served AS (
    SELECT
        user_id, event_ts, greatest(coalesce(bytes_read, 0), 0) AS bytes,
        sum(bytes) OVER (PARTITION BY date_trunc('hour', event_ts)) AS hour_bytes
    FROM distinct_events
)
SELECT
    grain, date_trunc(nullif(grain, 'total'), event_ts)::TIMESTAMP AS period_start,
    count(*) AS events, sum(bytes)::BIGINT AS bytes_served, count(DISTINCT user_id) AS viewers,
    max(hour_bytes)::BIGINT AS peak_hour_bytes
FROM served, unnest(['hour', 'day', 'month', 'total']) AS g(grain)
GROUP BY ALL
