-- uses: history
SELECT
    video_id,
    count(DISTINCT user_id) AS viewers,
    (rank() OVER (ORDER BY viewers) - 1) / count(*) OVER () AS popularity
FROM video_index
LEFT JOIN (
    FROM history WHERE event_ts >= DATE '2024-01-18' - 28 AND event_ts < DATE '2024-01-18'
) USING (video_id)
GROUP BY video_id
