-- uses: decoded_messages
-- Each video message with its operation, its document and its first failed check.
SELECT
    log_name, topic, log_partition, log_offset, broker_ts, value_bytes,
    CASE
        WHEN texts['envelope.type'] IN ('video.deleted', 'VIDEO_DELETED') THEN 'delete'
        WHEN texts['envelope.type']
            IN ('video.created', 'video.updated', 'VIDEO_CREATED', 'VIDEO_UPDATED') THEN 'upsert'
    END AS op,
    texts['payload.id'] AS video_id,
    CASE WHEN op = 'upsert' THEN {
        title: if(kinds['payload.title'] IS NULL, '', texts['payload.title']),
        description: if(kinds['payload.description'] IS NULL, '', texts['payload.description']),
        duration_seconds: numbers['payload.duration_seconds'],
        size_bytes: numbers['payload.size_bytes'],
        upload_status: if(kinds['payload.upload_status'] IS NULL, '', texts['payload.upload_status']),
        created_at: texts['payload.created_at'],
        updated_at: texts['payload.updated_at']
    } END AS document,
    CASE
        WHEN kinds IS NULL THEN 'malformed'
        WHEN kinds['envelope.payload'] <> 'object' THEN 'bad_payload'
        WHEN filled['payload.id'] IS NOT true THEN 'missing_key'
        WHEN op IS NULL THEN 'unknown_type'
        WHEN kinds['payload.id'] IN ('array', 'object') THEN 'bad_type'
        WHEN op = 'upsert' AND (
            list_has_any(['array', 'object'], [
                kinds['payload.title'], kinds['payload.description'], kinds['payload.upload_status'],
                kinds['payload.created_at'], kinds['payload.updated_at']
            ])
            OR (kinds['payload.duration_seconds'] <> 'null'
                AND numbers['payload.duration_seconds'] IS NULL)
            OR (kinds['payload.size_bytes'] <> 'null' AND numbers['payload.size_bytes'] IS NULL)
        ) THEN 'bad_type'
    END AS reason
FROM decoded_messages
WHERE log_name = 'video_log'
