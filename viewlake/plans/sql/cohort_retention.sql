-- uses: history
WITH weeks AS (
    SELECT
        user_id, date_trunc('week', event_day)::DATE AS week,
        min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM history
)
SELECT
    cohort_week, ((week - cohort_week) // 7)::INT AS week_no,
    count(DISTINCT user_id) AS active_viewers, cohort_size, active_viewers / cohort_size AS retention
FROM weeks
JOIN (SELECT cohort_week, count(DISTINCT user_id) AS cohort_size FROM weeks GROUP BY ALL)
    USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
