-- uses: monthly_sentiment ticker_totals
SELECT * EXCLUDE (sentiment_sum, eligible)
FROM monthly_sentiment JOIN ticker_totals USING (model, subreddit, ticker)
WHERE eligible
