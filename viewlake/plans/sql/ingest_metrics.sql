-- uses: watch_checked, video_checked
SELECT
    log_name,
    broker_ts::DATE AS log_day,
    coalesce(reason, CASE op WHEN 'upsert' THEN 'indexed' WHEN 'delete' THEN 'deleted' END, 'appended')
        AS outcome,
    count(*) AS messages,
    coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes
FROM (FROM watch_checked UNION ALL BY NAME FROM video_checked)
GROUP BY ALL
