-- uses: history
SELECT DISTINCT * EXCLUDE (ingested_at) FROM history
