SELECT upper(quote.ticker) AS ticker, date, quote.close AS close, make_timestamp(epoch_us(fetched_at)) AS fetched_at, download_id
FROM (SELECT *, unnest(quotes) AS quote FROM price_downloads)
WHERE quote.ticker IS NOT NULL AND isfinite(quote.close) AND quote.close > 0
