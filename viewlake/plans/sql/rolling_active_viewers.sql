-- uses: history
WITH active AS (
    SELECT DISTINCT user_id, event_day, min(event_day) OVER (PARTITION BY user_id) AS first_day
    FROM history
)
SELECT
    d.event_day,
    count(DISTINCT user_id) FILTER (a.event_day = d.event_day) AS active_1d,
    count(DISTINCT user_id) FILTER (a.event_day > d.event_day - 7) AS active_7d,
    count(DISTINCT user_id) AS active_28d,
    count(DISTINCT user_id) FILTER (first_day = d.event_day) AS new_viewers
FROM (SELECT DISTINCT event_day FROM active) d
JOIN active a ON a.event_day BETWEEN d.event_day - 27 AND d.event_day
GROUP BY d.event_day
