-- uses: all_events
SELECT
    event_day, video_id, count(*) AS events, count(DISTINCT user_id) AS viewers,
    coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read,
    CASE count(*) FILTER (from_log)
        WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted' ELSE 'updated'
    END AS merge_action
FROM all_events
GROUP BY event_day, video_id
