SELECT comment_id, subreddit, year, month, author, body, score,
       CASE WHEN regexp_full_match(created_utc, '[0-9]{1,10}')
            THEN make_timestamp(created_utc::BIGINT * 1000000) END AS created_at
FROM comments
WHERE body NOT IN ('[deleted]', '[removed]') AND length(body) > 10
  AND subreddit IS NOT NULL AND year BETWEEN 1 AND 9000 AND month BETWEEN 1 AND 12
