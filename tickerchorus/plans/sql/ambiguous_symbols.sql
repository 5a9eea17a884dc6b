-- uses: clean_comments symbol_universe
WITH written AS (
    SELECT spelling LIKE '$%' AS tagged, ltrim(spelling, '$') AS word
    FROM (SELECT unnest(regexp_extract_all(body, '\$?[\p{L}\p{N}_]+')) AS spelling FROM clean_comments)
)
SELECT ticker, count(*) FILTER (tagged) AS cashtag_uses, count(*) FILTER (NOT tagged AND word = ticker) AS capital_uses,
       count(*) FILTER (NOT tagged AND word <> ticker) AS plain_uses, plain_uses / count(*) AS plain_share,
       count(*) >= 10 AND plain_uses > cashtag_uses + capital_uses AS suspect
FROM written JOIN symbol_universe ON ticker = upper(word)
WHERE regexp_full_match(word, '[A-Za-z]{1,5}')
GROUP BY ticker
