-- uses: clean_comments
SELECT comment_id, subreddit, year, month, body, score
FROM clean_comments
WHERE ('0x' || md5('30:' || comment_id)[:8])::BIGINT < 0.07::DOUBLE * 4294967296
