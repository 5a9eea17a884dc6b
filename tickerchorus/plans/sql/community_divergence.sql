-- uses: ticker_totals
SELECT model, subreddit, ticker, total_mentions_sub AS mentions, total_sentiment_sub / total_mentions_sub AS sentiment,
       total_mentions_all - total_mentions_sub AS other_mentions,
       (total_sentiment_all - total_sentiment_sub) / nullif(other_mentions, 0) AS other_sentiment,
       (total_mentions_sub / sum(total_mentions_sub) OVER (PARTITION BY model, subreddit))
       / (total_mentions_all / sum(total_mentions_sub) OVER (PARTITION BY model)) AS attention_lift
FROM ticker_totals
QUALIFY total_mentions_sub >= 10
