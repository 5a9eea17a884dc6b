-- uses: monthly_sums
WITH known AS (
    SELECT now.model, now.subreddit, now.year, now.month, now.ticker,
           round(now.score_sum, 8)::DOUBLE AS score,
           sum(past.mentions)::BIGINT AS mentions_to_date, round(sum(past.score_sum), 8)::DOUBLE AS sentiment_to_date
    FROM monthly_sums now JOIN monthly_sums past USING (model, subreddit, ticker)
    WHERE (past.year, past.month) <= (now.year, now.month)
    GROUP BY ALL
)
SELECT model, subreddit, year, month, ticker,
       (row_number() OVER (PARTITION BY model, subreddit, year, month ORDER BY score DESC, ticker))::INT AS rank,
       score AS monthly_mention_sentiment_score, mentions_to_date, sentiment_to_date
FROM known
WHERE mentions_to_date >= 10 AND sentiment_to_date > 0
QUALIFY rank <= 15
