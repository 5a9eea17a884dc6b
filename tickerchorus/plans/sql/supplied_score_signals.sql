-- uses: ticker_mentions
SELECT subreddit, year, month, ticker, count(*) AS mentions, avg(score) AS sentiment,
       (sum(count(*)) OVER here)::BIGINT AS total_mentions_sub,
       coalesce(sum(sum(score)) OVER here, 0)::DOUBLE AS total_sentiment_sub,
       (sum(count(*)) OVER everywhere)::BIGINT AS total_mentions_all,
       coalesce(sum(sum(score)) OVER everywhere, 0)::DOUBLE AS total_sentiment_all
FROM ticker_mentions
GROUP BY subreddit, year, month, ticker
WINDOW here AS (PARTITION BY subreddit, ticker), everywhere AS (PARTITION BY ticker)
QUALIFY total_mentions_sub >= 10 AND total_sentiment_sub > 0
