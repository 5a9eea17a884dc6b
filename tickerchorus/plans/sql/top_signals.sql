-- uses: signal_panels
SELECT model, subreddit, year, month, ticker,
       (row_number() OVER (PARTITION BY model, subreddit, year, month
                           ORDER BY round(mentions * sentiment, 8) DESC, ticker))::INT AS rank,
       mentions AS monthly_mentions, sentiment AS monthly_sentiment,
       total_mentions_sub, total_sentiment_sub, total_mentions_all, total_sentiment_all,
       round(mentions * sentiment, 8) AS monthly_mention_sentiment_score
FROM signal_panels
QUALIFY rank <= 15
