-- uses: monthly_sums
SELECT *, total_mentions_sub >= 10 AND total_sentiment_sub > 0 AS eligible
FROM (
    SELECT model, subreddit, ticker, sum(mentions)::BIGINT AS total_mentions_sub,
           round(sum(score_sum), 8)::DOUBLE AS total_sentiment_sub
    FROM monthly_sums GROUP BY ALL
) JOIN (
    SELECT model, ticker, sum(mentions)::BIGINT AS total_mentions_all,
           round(sum(score_sum), 8)::DOUBLE AS total_sentiment_all
    FROM monthly_sums GROUP BY ALL
) USING (model, ticker)
