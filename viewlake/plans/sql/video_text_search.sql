WITH texts AS (
    SELECT video_id, regexp_extract_all(concat(title, ' ', description), '[\p{L}\p{Nd}]+') AS words
    FROM video_index
),
postings AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS holders
    FROM (
        SELECT video_id, len(words) AS length, lower(word) AS term, count(*) AS frequency
        FROM texts, unnest(words) AS w(word)
        GROUP BY ALL
    )
),
searches AS (
    SELECT DISTINCT search_text, lower(word) AS term
    FROM unnest(['vlaba', 'Zorvath KELUMI', 'ZÉLOMÅ', 'zhideth bzaveth fjemosk']) AS s(search_text),
        unnest(regexp_extract_all(search_text, '[\p{L}\p{Nd}]+')) AS w(word)
),
scores AS (
    SELECT search_text, video_id, sum(
        ln(1 + (document_count - holders + 0.5) / (holders + 0.5))
        * frequency / (frequency + 1.2 * (0.25 + 0.75 * length / mean_length))
    ) AS score
    FROM searches
    JOIN postings USING (term),
        (SELECT count(*) AS document_count, avg(len(words)) AS mean_length FROM texts)
    GROUP BY ALL
)
SELECT
    search_text,
    row_number() OVER (PARTITION BY search_text ORDER BY round(score, 9) DESC, video_id)::INT
        AS hit_rank,
    video_id, score
FROM scores
QUALIFY hit_rank <= 20
