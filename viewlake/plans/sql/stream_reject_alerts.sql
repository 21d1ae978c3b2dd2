-- uses: watch_checked
SELECT
    hour_start,
    sum(n)::BIGINT AS messages,
    sum(if(reason IS NULL, 0, n))::BIGINT AS rejected,
    rejected / sum(n) AS reject_rate,
    first(reason ORDER BY n DESC, reason) FILTER (reason IS NOT NULL) AS top_reason,
    rejected >= 3 AND rejected * 5 > sum(n) AS alert
FROM (
    SELECT date_trunc('hour', broker_ts) AS hour_start, reason, count(*) AS n
    FROM watch_checked
    GROUP BY ALL
)
GROUP BY hour_start
