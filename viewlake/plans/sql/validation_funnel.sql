-- uses: watch_checked, video_checked
WITH checks AS (
    SELECT log_name, generate_subscripts(names, 1)::INT AS check_no, unnest(names) AS check_name
    FROM (VALUES
        ('watch_log',
            ['malformed', 'bad_version', 'bad_payload', 'missing_key', 'bad_timestamp', 'bad_type']),
        ('video_log', ['malformed', 'bad_payload', 'missing_key', 'unknown_type', 'bad_type'])
    ) AS logs(log_name, names)
),
outcomes AS (
    SELECT log_name, coalesce(check_no, 99) AS failed_at
    FROM (
        SELECT log_name, reason AS check_name FROM watch_checked
        UNION ALL
        SELECT log_name, reason FROM video_checked
    ) LEFT JOIN checks USING (log_name, check_name)
)
SELECT
    log_name, check_no, check_name,
    count(*) FILTER (failed_at >= check_no) AS checked,
    count(*) FILTER (failed_at = check_no) AS rejected,
    count(*) FILTER (failed_at > check_no) AS passed
FROM checks LEFT JOIN outcomes USING (log_name)
GROUP BY ALL
