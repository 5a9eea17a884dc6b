SELECT DISTINCT date, ticker, close FROM prices WHERE isfinite(close) AND close > 0
