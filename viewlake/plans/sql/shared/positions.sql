SELECT consumer_group, topic, log_partition, next_offset
FROM consumer_commits
QUALIFY row_number() OVER (
    PARTITION BY consumer_group, topic, log_partition ORDER BY committed_at DESC, next_offset DESC
) = 1
