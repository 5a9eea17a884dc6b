-- uses: valence_mentions
SELECT subreddit, year, month, ticker, sum(copies)::BIGINT AS mentions, count(*) AS distinct_bodies,
       max(copies) AS largest_repeat, round(sum(copies * compound), 8) AS sentiment_sum,
       round(sum(compound), 8) AS distinct_sentiment_sum
FROM (SELECT subreddit, year, month, ticker, body, compound, count(*) AS copies FROM valence_mentions GROUP BY ALL)
GROUP BY ALL
HAVING max(copies) > 1
