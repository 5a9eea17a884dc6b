-- uses: named_comments
SELECT * EXCLUDE (tickers), unnest(tickers) AS ticker FROM named_comments
