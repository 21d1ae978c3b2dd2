-- uses: messages, positions
SELECT
    consumer_group, topic, log_partition, next_offset,
    max(log_offset) + 1 AS end_offset,
    count(*) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS pending_messages,
    min(broker_ts) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_pending_at
FROM (SELECT DISTINCT consumer_group, topic FROM consumer_commits)
JOIN messages USING (topic)
LEFT JOIN positions USING (consumer_group, topic, log_partition)
GROUP BY ALL
