-- uses: history
WITH hours AS (
    SELECT unnest(range(
        min(ingested_at::DATE)::TIMESTAMP, (max(ingested_at::DATE) + 1)::TIMESTAMP, INTERVAL 1 HOUR
    )) AS hour_start
    FROM history
),
counted AS (
    SELECT hour_start, count(ingested_at) AS events
    FROM hours
    LEFT JOIN history ON date_trunc('hour', ingested_at) = hour_start
    GROUP BY hour_start
)
SELECT
    hour_start, events,
    if(count(*) OVER week_before = 7, median(events) OVER week_before, NULL)::BIGINT AS baseline,
    CASE
        WHEN baseline IS NULL THEN 'unknown'
        WHEN events > 3 * baseline AND events >= baseline + 10 THEN 'surge'
        WHEN events < baseline / 3 AND events <= baseline - 10 THEN 'drop'
        ELSE 'normal'
    END AS verdict
FROM counted
WINDOW week_before AS (
    PARTITION BY hour(hour_start) ORDER BY hour_start ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
)
