-- uses: messages
-- The members of each message's envelope and payload; of a repeated key, the last.
-- An envelope also has one row with a null key, so that an empty one is told from none.
WITH envelopes AS MATERIALIZED (
    SELECT log_name, log_partition, log_offset, try(decode(msg_value)::JSON) AS document
    FROM messages
    WHERE try(json_type(decode(msg_value)::JSON)) = 'OBJECT'
),
outer_members AS MATERIALIZED (
    SELECT * FROM (
        SELECT
            log_name, log_partition, log_offset, 'envelope' AS key_level,
            unnest(json_keys(document)) AS key_name,
            unnest(json_extract(document, '$.*')) AS member,
            unnest(range(len(json_keys(document)) + 1)) AS place
        FROM envelopes
    )
    QUALIFY place = max(place) OVER (PARTITION BY log_name, log_partition, log_offset, key_name)
),
inner_members AS (
    SELECT * FROM (
        SELECT
            log_name, log_partition, log_offset, 'payload' AS key_level,
            unnest(json_keys(o.member)) AS key_name,
            unnest(json_extract(o.member, '$.*')) AS member,
            unnest(range(len(json_keys(o.member)))) AS place
        FROM outer_members o
        WHERE o.key_name = 'payload' AND json_type(o.member) = 'OBJECT'
    )
    QUALIFY place = max(place) OVER (PARTITION BY log_name, log_partition, log_offset, key_name)
)
SELECT
    log_name, log_partition, log_offset, key_level, key_name,
    member ->> '$' AS member_text,
    CASE
        WHEN json_type(member) = 'VARCHAR' THEN 'string'
        WHEN json_type(member) IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(json_type(member))
        ELSE 'number'
    END AS json_kind,
    CASE json_kind
        WHEN 'number' THEN try_cast(member_text AS DOUBLE) <> 0
        ELSE member::VARCHAR NOT IN ('null', '""', 'false', '[]', '{}')
    END AS is_filled,
    CASE WHEN json_kind = 'number' OR regexp_full_match(member_text, '[0-9]+') THEN
        try_cast(trunc(try_cast(member_text AS DECIMAL(38, 18))) AS BIGINT)
    END AS whole_number
FROM (SELECT * FROM outer_members UNION ALL SELECT * FROM inner_members)
