-- uses: messages, members
-- Each message with maps from 'envelope.<key>' and 'payload.<key>' to what the member holds.
SELECT *
FROM messages
LEFT JOIN (
    SELECT
        log_name, log_partition, log_offset,
        map_from_entries(list((member_path, json_kind))) AS kinds,
        map_from_entries(list((member_path, member_text))) AS texts,
        map_from_entries(list((member_path, is_filled))) AS filled,
        map_from_entries(list((member_path, whole_number))) AS numbers,
        count(*) FILTER (key_level = 'payload') AS payload_members
    FROM (SELECT *, concat_ws('.', key_level, key_name) AS member_path FROM members)
    GROUP BY ALL
) USING (log_name, log_partition, log_offset)
