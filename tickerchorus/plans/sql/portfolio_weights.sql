-- uses: top_signals
WITH picks AS (SELECT *, monthly_mention_sentiment_score AS score, 1 AS alpha FROM top_signals)
SELECT model, subreddit, year, month, ticker, monthly_mention_sentiment_score, weight, weight_pct
FROM (@weigh_picks)
