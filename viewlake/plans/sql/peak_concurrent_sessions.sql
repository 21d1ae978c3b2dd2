-- uses: history
WITH spans AS (
    SELECT event_day, min(event_ts) AS opened, max(event_ts) AS closed
    FROM history
    WHERE session_id <> ''
    GROUP BY event_day, user_id, session_id
),
openings AS (
    SELECT DISTINCT event_day, opened AS peak_at, count(*) OVER (PARTITION BY event_day) AS sessions
    FROM spans
)
SELECT event_day, sessions, count(*) AS peak_sessions, peak_at
FROM openings
JOIN spans USING (event_day)
WHERE peak_at BETWEEN opened AND closed
GROUP BY event_day, sessions, peak_at
QUALIFY row_number() OVER (PARTITION BY event_day ORDER BY count(*) DESC, peak_at) = 1
