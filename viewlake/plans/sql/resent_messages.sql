-- uses: messages
SELECT
    log_name,
    first(m.log_partition ORDER BY broker_ts, m.log_partition, m.log_offset) AS log_partition,
    first(m.log_offset ORDER BY broker_ts, m.log_partition, m.log_offset) AS log_offset,
    count(*) AS copies,
    count(DISTINCT m.log_partition) AS partition_count,
    min(broker_ts) AS first_broker_ts,
    max(broker_ts) AS last_broker_ts
FROM messages m
WHERE value_bytes > 0
GROUP BY log_name, msg_value
HAVING count(*) > 1
