-- uses: ingest_archive_lines
SELECT comment_id, retrieved_at, subreddit, body, created_utc, score, year, month
FROM ingest_archive_lines
WHERE line_id IN (SELECT min(line_id) FROM archive_lines GROUP BY comment_id, retrieved_at, line)
  AND body NOT IN ('[deleted]', '[removed]') AND length(body) > 10
  AND subreddit IS NOT NULL AND year BETWEEN 1 AND 9000 AND month BETWEEN 1 AND 12
