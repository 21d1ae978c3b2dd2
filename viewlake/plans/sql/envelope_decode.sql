-- uses: decoded_messages
SELECT
    log_name, log_partition, log_offset,
    kinds IS NOT NULL AS decoded,
    CASE
        WHEN kinds['envelope.type'] = 'string' THEN texts['envelope.type']
        WHEN decoded AND kinds['envelope.type'] IS NULL THEN ''
    END AS event_type,
    if(kinds['envelope.version'] = 'string', texts['envelope.version'], NULL) AS envelope_version,
    if(decoded, coalesce(kinds['envelope.payload'], 'object'), NULL) AS payload_kind,
    if(payload_kind = 'object', payload_members, NULL)::INT AS payload_keys
FROM decoded_messages
