-- uses: scored_mentions next_month_growth
SELECT ticker, year, month, (year, month) >= (2024, 7) AS held_out, growth, ln(count(*) / 3) AS log_mentions,
       avg(sentiment) FILTER (model = 'dictionary') AS dictionary, avg(sentiment) FILTER (model = 'valence') AS valence,
       avg(sentiment) FILTER (model = 'polarity') AS polarity
FROM scored_mentions LEFT JOIN next_month_growth USING (ticker, year, month)
GROUP BY ALL
HAVING count(*) >= 30
