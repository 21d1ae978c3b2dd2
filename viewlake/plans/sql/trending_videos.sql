-- uses: history
WITH audiences AS (
    SELECT event_day, video_id, count(DISTINCT user_id) AS viewers FROM history GROUP BY ALL
),
lifts AS (
    SELECT
        a.event_day, a.video_id, a.viewers,
        coalesce(sum(p.viewers), 0)::BIGINT AS prior_viewer_days,
        7 * a.viewers / (prior_viewer_days + 7) AS lift
    FROM audiences a
    LEFT JOIN audiences p
        ON p.video_id = a.video_id AND p.event_day BETWEEN a.event_day - 7 AND a.event_day - 1
    GROUP BY 1, 2, 3
)
SELECT
    event_day,
    row_number() OVER (PARTITION BY event_day ORDER BY lift DESC, viewers DESC, video_id)::INT
        AS trend_rank,
    video_id, viewers, prior_viewer_days, lift
FROM lifts
WHERE lift > 1
QUALIFY trend_rank <= 10
