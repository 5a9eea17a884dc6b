-- uses: point_in_time_picks closes
WITH picks AS (
    SELECT * REPLACE ({'name': model, 'alpha': alpha} AS model), monthly_mention_sentiment_score AS score
    FROM (SELECT *, unnest([0, 0.5, 1, 2, 5, 10, 100])::DOUBLE AS alpha FROM point_in_time_picks)
), allocations AS (@weigh_picks), spans AS (
    SELECT model, subreddit, trade_month, min(date) AS first_day, max(date) AS last_day FROM (@trading_calendars) GROUP BY ALL
), months AS (
    SELECT subreddit, trade_month, model['name'] AS name, model['alpha'] AS alpha,
           coalesce(sum(traded_weight * sold.close / bought.close), 0) AS growth
    FROM (SELECT *, (make_date(year, month, 1) + INTERVAL 1 MONTH)::DATE AS trade_month FROM (@normalized_holdings)) held
    JOIN spans USING (model, subreddit, trade_month)
    LEFT JOIN closes bought ON bought.ticker = held.ticker AND bought.date = first_day
    LEFT JOIN closes sold ON sold.ticker = held.ticker AND sold.date = last_day
    GROUP BY ALL
), records AS (
    SELECT subreddit, trade_month, name AS model, alpha, round(coalesce(product(growth) OVER earlier, 1), 8) AS past_growth, growth
    FROM months
    WINDOW earlier AS (PARTITION BY subreddit, name, alpha ORDER BY trade_month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), chosen AS (
    FROM records
    QUALIFY row_number() OVER (PARTITION BY subreddit, trade_month ORDER BY past_growth DESC, alpha <> 1, alpha DESC, model) = 1
)
SELECT *, 10000 * product(growth) OVER (PARTITION BY subreddit ORDER BY trade_month) AS closing_capital FROM chosen
