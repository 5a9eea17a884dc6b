-- uses: top_signals
WITH sampled AS (
    SELECT seed, subreddit, year, month, ticker, count(*) AS mentions,
           sum(sentiment::VARCHAR::DECIMAL(38, 18)) AS score_sum
    FROM (SELECT *, unnest(range(1, 21)) AS seed FROM scored_mentions WHERE model = 'dictionary')
    WHERE ('0x' || md5(seed || ':' || comment_id)[:8])::BIGINT < 0.07::DOUBLE * 4294967296
    GROUP BY ALL
), eligible AS (
    SELECT * FROM sampled
    WINDOW whole AS (PARTITION BY seed, subreddit, ticker)
    QUALIFY sum(mentions) OVER whole >= 10 AND round(sum(score_sum) OVER whole, 8) > 0
), picked AS (
    SELECT *, row_number() OVER (PARTITION BY seed, subreddit, year, month
                                 ORDER BY round(score_sum, 8) DESC, ticker) AS place
    FROM eligible
    QUALIFY place <= 15
)
SELECT subreddit, year, month, ticker, rank AS full_rank, count(place)::INT AS times_picked,
       min(place)::INT AS best_rank, max(place)::INT AS worst_rank
FROM (FROM top_signals WHERE model = 'dictionary') FULL JOIN picked USING (subreddit, year, month, ticker)
GROUP BY ALL
