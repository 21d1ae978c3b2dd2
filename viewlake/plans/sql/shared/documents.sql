SELECT * REPLACE (indexed_at AT TIME ZONE 'UTC' AS indexed_at) FROM video_index
