-- uses: history
WITH audiences AS (
    SELECT event_day, video_id, count(DISTINCT user_id) AS viewers FROM history GROUP BY ALL
)
SELECT
    event_day,
    row_number() OVER (PARTITION BY event_day ORDER BY viewers DESC, video_id)::INT AS chart_rank,
    video_id, title, viewers, viewers / day_viewers AS audience_share
FROM audiences
JOIN (SELECT event_day, count(DISTINCT user_id) AS day_viewers FROM history GROUP BY ALL)
    USING (event_day)
LEFT JOIN video_index USING (video_id)
QUALIFY chart_rank <= 10
