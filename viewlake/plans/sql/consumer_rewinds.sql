-- uses: messages
WITH rewinds AS (
    SELECT
        consumer_group, topic, log_partition,
        committed_at AT TIME ZONE 'UTC' AS committed_at,
        lag(next_offset) OVER (
            PARTITION BY consumer_group, topic, log_partition ORDER BY c.committed_at, next_offset
        ) AS from_offset,
        next_offset AS to_offset
    FROM consumer_commits c
    QUALIFY to_offset < from_offset
)
SELECT r.*, (
    SELECT count(*) FROM messages m
    WHERE m.topic = r.topic AND m.log_partition = r.log_partition
        AND m.log_offset >= r.to_offset AND m.log_offset < r.from_offset
) AS replayed_messages
FROM rewinds r
