-- uses: messages, members
SELECT
    log_name, key_level, key_name, json_kind, count(*) AS messages,
    min(broker_ts) AS first_seen_at, max(broker_ts) AS last_seen_at
FROM members
JOIN messages USING (log_name, log_partition, log_offset)
WHERE key_name IS NOT NULL
GROUP BY ALL
