-- uses: history
WITH marks AS (
    SELECT
        user_id, coalesce(session_id, '') AS session_id, video_id, event_ts, is_completion,
        max(bytes_read) AS bytes
    FROM history
    WHERE is_start OR is_completion
    GROUP BY 1, 2, 3, 4, 5
)
SELECT
    user_id, session_id, video_id, event_ts AS started_at,
    lead(if(is_completion, event_ts, NULL)) OVER in_order AS completed_at,
    lead(if(is_completion, bytes, NULL)) OVER in_order AS bytes_read,
    (epoch_us(completed_at) - epoch_us(event_ts)) / 1e6 AS elapsed_seconds
FROM marks
WINDOW in_order AS (PARTITION BY user_id, session_id, video_id ORDER BY event_ts, is_completion)
QUALIFY NOT is_completion
