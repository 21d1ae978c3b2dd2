-- uses: session_overlaps
SELECT
    video_id,
    row_number() OVER (
        PARTITION BY video_id ORDER BY shared_sessions DESC, other_sessions, other_video_id
    )::INT AS related_rank,
    other_video_id, shared_sessions, shared_sessions / sqrt(sessions * other_sessions) AS similarity
FROM session_overlaps
QUALIFY related_rank <= 10
