-- uses: history
SELECT
    user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY max(event_ts) DESC, video_id)::INT AS recency_rank,
    video_id, title, max(event_ts) AS last_watched_at,
    count(DISTINCT event_day) AS days_watched, bool_or(is_completion) AS ever_completed
FROM history
JOIN video_index USING (video_id)
GROUP BY user_id, video_id, title
QUALIFY recency_rank <= 20
