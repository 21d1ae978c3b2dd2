-- uses: history
SELECT
    event_day,
    count(*) AS events,
    count(*) FILTER (ingested_at::DATE > event_day) AS late_events,
    count(*) FILTER (event_ts > ingested_at) AS future_events,
    count(DISTINCT ingested_at::DATE) AS ingest_days,
    max(ingested_at::DATE - event_day)::INT AS max_days_late,
    max(ingested_at) AS last_ingested_at
FROM history
GROUP BY event_day
