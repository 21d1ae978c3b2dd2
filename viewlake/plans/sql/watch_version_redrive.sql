-- uses: watch_checked
SELECT
    event_day,
    if(envelope_version = '1.1', device, NULL) AS device,
    count(*) AS row_count,
    count(*) FILTER (envelope_version = '1.1') AS recovered_rows,
    coalesce(sum(bytes_read), 0)::BIGINT AS bytes_read
FROM watch_checked
WHERE envelope_version IN ('1.0', '1.1') AND content_fault IS NULL
GROUP BY 1, 2
