-- uses: changes
WITH timed AS (
    SELECT *, CASE
        WHEN updated_at >= '0001' AND regexp_full_match(
            updated_at,
            '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)'
        ) THEN try_cast(regexp_replace(updated_at, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
            AT TIME ZONE 'UTC'
    END AS updated_ts
    FROM changes
)
SELECT
    log_partition, log_offset, video_id, updated_ts,
    max(updated_ts) OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_seen_ts,
    lead(op) OVER in_order IS NULL AS still_current
FROM timed
WINDOW in_order AS (PARTITION BY video_id ORDER BY log_offset, log_partition)
QUALIFY updated_ts < newest_seen_ts
