-- uses: changes
WITH runs AS (
    SELECT *, if(op = 'delete', '(deleted)', upload_status) AS status
    FROM changes
    WHERE status <> ''
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY video_id ORDER BY log_offset, log_partition)
),
steps AS (
    SELECT
        video_id, status AS from_status, lead(status) OVER in_order AS to_status,
        greatest(epoch_us(lead(broker_ts) OVER in_order) - epoch_us(broker_ts), 0) / 1e6 AS seconds
    FROM runs
    WINDOW in_order AS (PARTITION BY video_id ORDER BY log_offset, log_partition)
)
SELECT
    from_status, to_status, count(*) AS transitions, count(DISTINCT video_id) AS videos,
    avg(seconds) AS mean_wait_seconds, max(seconds) AS max_wait_seconds
FROM steps
WHERE to_status IS NOT NULL
GROUP BY ALL
