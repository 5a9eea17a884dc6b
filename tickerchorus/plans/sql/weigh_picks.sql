-- Expects picks(model, subreddit, year, month, ticker, rank, score, alpha).
WITH weighted AS (
    SELECT *, round_even((score + alpha) / nullif(round(sum(score) OVER held + alpha * count(*) OVER held, 8), 0)
                         * 1e5, 0) / 1e5 AS weight
    FROM picks
    WINDOW held AS (PARTITION BY model, subreddit, year, month)
), shares AS (
    SELECT *, round_even(weight * 100 * 1e2, 0) / 1e2 AS pct FROM weighted
)
SELECT * EXCLUDE (pct),
       if(rank = max(rank) OVER held,
          round_even((pct + round_even((100 - sum(pct) OVER held) * 1e2, 0) / 1e2) * 1e2, 0) / 1e2,
          pct) AS weight_pct
FROM shares
WINDOW held AS (PARTITION BY model, subreddit, year, month)
