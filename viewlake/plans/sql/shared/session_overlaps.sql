-- Every ordered pair of videos that at least two sessions hold.
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS sessions
    FROM (SELECT DISTINCT user_id, session_id, video_id FROM watch_history WHERE session_id <> '')
)
SELECT
    a.video_id, b.video_id AS other_video_id, a.sessions, b.sessions AS other_sessions,
    count(*) AS shared_sessions
FROM held a
JOIN held b USING (user_id, session_id)
WHERE a.video_id <> b.video_id
GROUP BY ALL
HAVING count(*) >= 2
