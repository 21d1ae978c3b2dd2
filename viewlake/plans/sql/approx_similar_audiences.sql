WITH audiences AS (
    SELECT *, count(*) OVER (PARTITION BY video_id) AS viewers
    FROM (SELECT DISTINCT video_id, user_id FROM watch_history)
    QUALIFY viewers >= 5
)
SELECT
    a.video_id AS video_a, b.video_id AS video_b, count(*) AS shared_viewers,
    count(*) / (a.viewers + b.viewers - count(*)) AS jaccard
FROM audiences a
JOIN audiences b ON a.user_id = b.user_id AND a.video_id < b.video_id
GROUP BY a.video_id, b.video_id, a.viewers, b.viewers
HAVING 10 * count(*) >= 3 * (a.viewers + b.viewers - count(*))
