-- uses: candidate_lists symbol_universe
WITH uses AS (
    SELECT symbol,
           len(list_filter(candidates, lambda w: w = symbol)) AS occurrences,
           list_contains(regexp_extract_all(body, '\$[\p{L}\p{N}_]+'), '$' || symbol) AS tagged
    FROM (SELECT body, candidates, unnest(list_distinct(candidates)) AS symbol FROM candidate_lists)
)
SELECT symbol,
       CASE WHEN symbol IN (SELECT ticker FROM excluded_symbols) THEN 'excluded'
            WHEN symbol IN (SELECT ticker FROM symbol_universe) THEN 'listed'
            ELSE 'unlisted' END AS status,
       sum(occurrences)::BIGINT AS occurrences,
       count(*) AS comments,
       count(*) FILTER (tagged) AS cashtag_comments
FROM uses
GROUP BY symbol
