-- uses: closes
SELECT ticker, year(date - INTERVAL 1 MONTH) AS year, month(date - INTERVAL 1 MONTH) AS month,
       arg_max(close, date) / arg_min(close, date) AS growth
FROM closes
GROUP BY ALL
HAVING count(*) >= 2
