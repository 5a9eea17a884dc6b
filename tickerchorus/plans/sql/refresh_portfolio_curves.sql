-- uses: portfolio_curves merge_price_downloads
WITH merged AS (
    SELECT date, ticker, close FROM merge_price_downloads UNION ALL SELECT date, ticker, NULL FROM prices
), rebuilt AS (
    WITH prices AS (FROM merged) FROM (@portfolio_curves)
)
SELECT rebuilt.*, portfolio_curves.value AS previous_value
FROM rebuilt LEFT JOIN portfolio_curves USING (model, subreddit, date)
