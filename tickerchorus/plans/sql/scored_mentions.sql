-- uses: ticker_mentions model_scores
SELECT model, comment_id, subreddit, year, month, created_at, ticker, sentiment
FROM ticker_mentions JOIN model_scores USING (comment_id)
