WITH objects AS MATERIALIZED (
    FROM archive_lines WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END
)
SELECT line_id, comment_id, make_timestamp(epoch_us(retrieved_at)) AS retrieved_at,
       CASE WHEN json_type(line, '$.archived') = 'BOOLEAN' THEN (line ->> 'archived') = 'true' END AS archived,
       line ->> 'author' AS author,
       line ->> 'body' AS body,
       CASE WHEN json_type(line, '$.score') LIKE '%BIGINT' THEN try_cast(line ->> 'score' AS BIGINT) END AS score,
       line ->> 'created_utc' AS created_utc,
       line ->> 'subreddit' AS subreddit,
       CASE WHEN json_type(line, '$.year') LIKE '%BIGINT' THEN try_cast(line ->> 'year' AS INT) END AS year,
       CASE WHEN json_type(line, '$.month') LIKE '%BIGINT' THEN try_cast(line ->> 'month' AS INT) END AS month
FROM objects
