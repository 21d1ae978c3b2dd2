-- uses: history, watch_events
-- The stored history together with the rows that the watch log adds.
SELECT false AS from_log, * FROM history
UNION ALL BY NAME
SELECT true AS from_log, * FROM watch_events
