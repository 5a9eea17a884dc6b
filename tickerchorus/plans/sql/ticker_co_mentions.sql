-- uses: ticker_mentions
WITH joint AS (
    SELECT ticker_a, ticker_b, count(*) AS together
    FROM (SELECT ticker_a, unnest(tickers) AS ticker_b FROM (SELECT unnest(tickers) AS ticker_a, tickers FROM named_comments))
    WHERE ticker_a < ticker_b
    GROUP BY ALL
), alone AS (
    SELECT ticker, count(*) AS mentions FROM ticker_mentions GROUP BY ticker
)
SELECT joint.*, a.mentions AS mentions_a, b.mentions AS mentions_b, together / (a.mentions + b.mentions - together) AS jaccard
FROM joint JOIN alone a ON a.ticker = ticker_a JOIN alone b ON b.ticker = ticker_b
