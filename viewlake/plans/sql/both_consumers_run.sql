-- uses: all_events, synced_documents
SELECT
    video_id, indexed_at IS NOT NULL AS is_indexed, title, upload_status,
    count(user_id) AS events, count(DISTINCT user_id) AS viewers,
    coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read, max(event_ts) AS last_watched_at
FROM synced_documents FULL JOIN all_events USING (video_id)
GROUP BY ALL
