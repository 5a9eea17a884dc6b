-- uses: ingest_archive_lines
SELECT comment_id, archived, author, body, score, created_utc, subreddit, year, month, retrieved_at,
       CASE WHEN line_id IS NULL THEN 'kept'
            WHEN comment_id IN (SELECT comment_id FROM comments) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (
    SELECT * REPLACE (make_timestamp(epoch_us(retrieved_at)) AS retrieved_at) FROM comments
    UNION ALL BY NAME FROM ingest_archive_lines
)
QUALIFY row_number() OVER (PARTITION BY comment_id ORDER BY retrieved_at DESC, line_id DESC NULLS FIRST) = 1
