-- uses: history
SELECT
    ingested_at::DATE AS ingest_day,
    count(*) AS row_count,
    count(*) FILTER (NOT is_start AND NOT is_completion) AS other_types,
    count(*) FILTER (coalesce(session_id, '') = '') AS no_session,
    count(*) FILTER (trim(video_id, ' ') <> video_id OR trim(user_id, ' ') <> user_id) AS padded_ids,
    count(*) FILTER (bytes_read IS NULL) AS null_bytes,
    count(*) FILTER (bytes_read < 0) AS negative_bytes,
    count(*) FILTER (indexed_at IS NULL) AS unknown_videos,
    count(*) - count(DISTINCT (event_type, video_id, user_id, session_id, bytes_read, event_ts))
        AS surplus_rows
FROM history
LEFT JOIN video_index USING (video_id)
GROUP BY ALL
