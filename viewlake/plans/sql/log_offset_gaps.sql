-- uses: messages
SELECT
    log_name, log_partition,
    lag(log_offset) OVER in_order + 1 AS gap_start,
    log_offset - 1 AS gap_end,
    log_offset - gap_start AS missing_offsets,
    lag(broker_ts) OVER in_order AS before_ts,
    broker_ts AS after_ts
FROM messages
WINDOW in_order AS (PARTITION BY log_name, log_partition ORDER BY log_offset)
QUALIFY missing_offsets > 0
