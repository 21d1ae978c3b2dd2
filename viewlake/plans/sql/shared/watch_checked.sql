-- uses: decoded_messages
-- Each watch message with its event time and its first failed check.
WITH split AS (
    SELECT *, regexp_extract(
        texts['envelope.timestamp'],
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
        || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'second', 'fraction', 'sign', 'hours', 'minutes']
    ) AS t
    FROM decoded_messages
    WHERE log_name = 'watch_log'
),
timed AS (
    SELECT *, CASE
        WHEN kinds['envelope.timestamp'] IS NULL THEN TIMESTAMP '2024-02-01'
        WHEN t.day >= '0001' THEN
            try_cast(t.day || ' ' || if(t.clock = '', '00:00', t.clock) || ':'
                || lpad(t.second, 2, '0') || '.' || rpad(t.fraction, 6, '0') AS TIMESTAMP)
            - to_minutes(if(t.sign = '-', -1, 1)
                * coalesce(try_cast(t.hours AS INT) * 60 + try_cast(t.minutes AS INT), 0))
    END AS event_ts
    FROM split
),
checked AS (
    SELECT *, CASE
        WHEN kinds['envelope.payload'] <> 'object' THEN 'bad_payload'
        WHEN (filled['payload.video_id'] AND filled['payload.user_id']) IS NOT true THEN 'missing_key'
        WHEN event_ts IS NULL THEN 'bad_timestamp'
        WHEN kinds['envelope.type'] NOT IN ('string', 'null')
            OR kinds['payload.video_id'] <> 'string'
            OR kinds['payload.user_id'] <> 'string'
            OR kinds['payload.session_id'] NOT IN ('string', 'null')
            OR kinds['payload.bytes_read'] NOT IN ('number', 'null')
            OR (kinds['payload.bytes_read'] = 'number' AND numbers['payload.bytes_read'] IS NULL)
            THEN 'bad_type'
    END AS content_fault
    FROM timed
)
SELECT
    log_name, topic, log_partition, log_offset, broker_ts, value_bytes, content_fault,
    if(kinds['envelope.version'] = 'string', texts['envelope.version'], NULL) AS envelope_version,
    CASE
        WHEN kinds IS NULL THEN 'malformed'
        WHEN envelope_version IS DISTINCT FROM '1.0' THEN 'bad_version'
        ELSE content_fault
    END AS reason,
    if(kinds['envelope.type'] IS NULL, '', texts['envelope.type']) AS event_type,
    texts['payload.video_id'] AS video_id,
    texts['payload.user_id'] AS user_id,
    if(kinds['payload.session_id'] IS NULL, '', texts['payload.session_id']) AS session_id,
    if(kinds['payload.bytes_read'] IS NULL, 0, numbers['payload.bytes_read']) AS bytes_read,
    if(kinds['payload.device'] = 'string', texts['payload.device'], NULL) AS device,
    kinds['envelope.timestamp'] IS NULL AS took_clock,
    event_ts,
    TIMESTAMP '2024-02-01' AS ingested_at,
    event_ts::DATE AS event_day
FROM checked
