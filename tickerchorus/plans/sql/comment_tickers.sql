-- uses: named_comments
SELECT comment_id, subreddit, year, month, author, created_at, tickers FROM named_comments
