SELECT ticker, list(DISTINCT exchange ORDER BY exchange) AS exchanges
FROM (
    SELECT exchange, upper(regexp_replace(symbol, '^[\p{Z}\t-\r\x{85}]+|[\p{Z}\t-\r\x{85}]+$', '', 'g')) AS ticker
    FROM listings
)
WHERE ticker <> '' AND ticker NOT IN (SELECT ticker FROM excluded_symbols)
GROUP BY ticker
