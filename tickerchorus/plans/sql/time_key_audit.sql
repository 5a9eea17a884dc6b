-- uses: clean_comments
SELECT subreddit, year, month, count(*) AS comments, count(*) FILTER (created_at IS NULL) AS no_time,
       count(*) FILTER (year(created_at) <> year OR month(created_at) <> month) AS misfiled,
       count(*) FILTER (retrieved >= epoch_us(make_date(year, month, 1) + INTERVAL 1 MONTH)) AS after_close,
       floor(max(retrieved - epoch_us(created_at)) / 1e6)::BIGINT AS max_delay_seconds
FROM clean_comments JOIN (SELECT DISTINCT comment_id, epoch_us(retrieved_at) AS retrieved FROM comments) USING (comment_id)
GROUP BY ALL
