-- uses: top_signals model_pairs
WITH picked AS (
    SELECT model_a, model_b, subreddit, year, month, ticker, bool_or(model = model_a) AS a, bool_or(model = model_b) AS b
    FROM top_signals JOIN model_pairs ON model IN (model_a, model_b)
    GROUP BY ALL
)
SELECT model_a, model_b, subreddit, year, month, (count(*) FILTER (a))::INT AS picks_a, (count(*) FILTER (b))::INT AS picks_b,
       (count(*) FILTER (a AND b))::INT AS shared, count(*) FILTER (a AND b) / count(*) AS jaccard,
       coalesce(list(ticker ORDER BY ticker) FILTER (NOT b), []) AS only_a,
       coalesce(list(ticker ORDER BY ticker) FILTER (NOT a), []) AS only_b
FROM picked
GROUP BY ALL
