-- uses: messages
SELECT
    log_name, topic, log_partition, count(*) AS messages,
    min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts,
    count(*) - count(msg_value) AS null_values,
    coalesce(sum(value_bytes), 0)::BIGINT AS value_bytes
FROM messages
GROUP BY ALL
